"""Helpers for building SQL expressions and converting them to columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**exprs: str) -> list[Column]:
    """Build columns for `select` or `agg`, each aliased to its keyword."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def derived_columns(**exprs: str) -> dict[str, Column]:
    """Build columns for `withColumns`. An expression may reference the new columns listed before it."""
    return {name: F.expr(expr) for name, expr in exprs.items()}


def named_struct(**exprs: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {expr}" for name, expr in exprs.items())
        + ")"
    )


def pushdown_barrier(**exprs: str) -> Column:
    """Build columns for `select` that block predicate pushdown, so downstream filters do not recompute them.

    A filter on an ordinary column is pushed down with the whole expression inlined, which multiplies the cost of a
    long chain of expressions. Filters on a generator's output are not pushed below it.
    """
    return F.expr(f"inline(array({named_struct(**exprs)}))")


def double_literal(value: float) -> str:
    """Format a number as a double literal, since SQL parses a bare `0.5` as a decimal."""
    return f"({float(value)!r}D)"


def string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def row_hash(columns: Iterable[str]) -> str:
    """Compute a 64-bit hash of the columns that also accounts for which of them are null."""
    return f"xxhash64({', '.join(f'{column} IS NULL, {column}' for column in columns) or 0})"


def is_finite(value: str) -> str:
    """Check that the value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def finite_or_null(value: str) -> str:
    """Return the value if it is finite, otherwise null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def exceeds(value: str, threshold: float) -> str:
    """Check that the value is finite and strictly greater than the threshold."""
    return f"({value} > {double_literal(threshold)} AND {value} < double('inf'))"


def all_not_null(*columns: str) -> str:
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def parse_strict_int(text: str) -> str:
    """Parse an optionally signed 32-bit integer, ignoring surrounding spaces. Return null for any other input."""
    return rf"try_cast(regexp_extract({text}, r'\A *([+-]?[0-9]+) *\z', 1) AS INT)"
