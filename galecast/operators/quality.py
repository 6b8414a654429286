"""Validate the constraints that Parquet does not enforce: check constraints, foreign keys and unique keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from galecast.functions.columns import (
    derived_columns,
    aliased_columns,
    all_not_null,
    row_hash,
)
from galecast.operators.joins import (
    broadcast_if_small,
    left_join_nullable_key,
    estimate_task_count,
)
from galecast.sources.scratch import materialize_observed

_ID_ROW_BYTES = 24
# Approximate row count at which a key is treated as skewed, and how many of those rows the sample is expected to hold.
_CROWDED_ROWS, _SAMPLED_COPIES = 100_000, 10
# Keys take many times more space in a hash table than in Parquet. Tasks are sized for a growth factor in this range.
_LEAST_GROWTH, _FULL_GROWTH = 4, 96


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint of the table they are about to be published to."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `ConstraintViolation` with a few example rows if `violations` is not empty."""
    if examples := violations.limit(5).collect():
        raise ConstraintViolation(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def explode_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return each row once per `rule` whose condition it matches. A null condition counts as false."""
    rule_exprs = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    return df.withColumns(derived_columns(rule=f"explode(array({rule_exprs}))")).filter(
        "rule IS NOT NULL"
    )


def _value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows (`n_rows`) for each `id` in each key column (`child_column`), in a single pass.

    Each id has one counter per column, since grouping by a number alone is far cheaper than by a name and a number.
    """
    if len(keys) == 1:
        id_counts = df.groupBy(*aliased_columns(id=keys[0])).agg(
            *aliased_columns(n_rows="count(*)")
        )
        return union_with_label("child_column", {keys[0]: id_counts})
    count_exprs = {
        key: f"count_if(place = {position})" for position, key in enumerate(keys)
    }
    return (
        df.selectExpr(f"posexplode(array({', '.join(keys)})) AS (place, id)")
        .groupBy("id")
        .agg(*aliased_columns(**count_exprs))
        .unpivot("id", list(keys), "child_column", "n_rows")
        .filter("n_rows > 0")
    )


def find_orphan_keys(child: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return the foreign key values missing from their parent tables, with row counts. Null keys are ignored.

    Values are aggregated before the lookup, so even a heavily skewed key contributes only one row to the join.
    """
    parent_ids = {
        key: parent.selectExpr(f"{key} AS missing_id")
        for key, parent in parents.items()
    }
    known_ids = union_with_label("child_column", parent_ids)
    return (
        _value_counts(child, list(parents))
        .selectExpr("child_column", "id AS missing_id", "n_rows")
        .filter("missing_id IS NOT NULL")
        .join(known_ids, ["child_column", "missing_id"], "left_anti")
    )


def with_unknown_key(child: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add `unknown_key`: the first foreign key column whose value is missing from its parent table, or null.

    Only the distinct values are joined with the parents, and this runs eagerly. Child rows are then joined with the
    orphan keys, usually few or none, so they are not shuffled however large the parents are.
    """
    count_exprs = {key: f"count_if(child_column = '{key}')" for key in parents}
    orphans, orphan_counts = materialize_observed(
        find_orphan_keys(child, parents), **count_exprs
    )
    joined, flag_columns = child, []
    for key in filter(orphan_counts.get, parents):
        flag_columns.append(f"_lacks_{key}")
        orphan_ids = orphans.filter(f"child_column = '{key}'").selectExpr(
            f"missing_id AS {key}", f"'{key}' AS {flag_columns[-1]}"
        )
        joined = left_join_nullable_key(
            joined,
            broadcast_if_small(orphan_ids, _ID_ROW_BYTES * orphan_counts[key]),
            key,
        )
    return joined.selectExpr(
        *child.columns,
        f"coalesce({', '.join([*flag_columns, 'string(NULL)'])}) AS unknown_key",
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row. Keys containing a null are ignored."""
    return (
        df.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(*aliased_columns(n_rows="count(*)"))
        .filter("n_rows > 1")
    )


def _audit_task_count(df: DataFrame) -> int:
    """Prefer many small tasks. Exceed the bypass merge threshold, where shuffles buffer rows, only for huge tables."""
    bypass_threshold = int(
        df.sparkSession.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )
    return max(
        min(estimate_task_count(df, _FULL_GROWTH), bypass_threshold),
        estimate_task_count(df, _LEAST_GROWTH),
    )


def audit_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary counting a table's duplicate keys and how many of them have conflicting rows.

    Rows are compared by a 64-bit hash of their non-key columns, which avoids a second shuffle of the table. Most keys
    are unique, so map-side aggregation would buffer a whole file without reducing it. Rows are repartitioned first,
    into more tasks for a larger table. Skewed keys are detected by sampling and salted before they are counted.
    """
    hash_expr = row_hash(column for column in df.columns if column not in keys)
    hashed = df.filter(all_not_null(*keys)).selectExpr(*keys, f"{hash_expr} AS _others")
    sampled = hashed.select(*keys).sample(_SAMPLED_COPIES / _CROWDED_ROWS, seed=0)
    skewed_keys = (
        find_duplicate_keys(sampled, keys)
        .filter(f"n_rows >= {_SAMPLED_COPIES}")
        .selectExpr(*keys, "true AS _is_crowded")
    )
    salted = hashed.join(broadcast(skewed_keys), list(keys), "left").selectExpr(
        *hashed.columns, "if(_is_crowded, spark_partition_id(), -1) AS _lane"
    )
    duplicates = (
        salted.repartition(_audit_task_count(df), *keys, "_lane")
        .groupBy(*keys, "_lane")
        .agg(
            *aliased_columns(
                _rows="count(*)", _least="min(_others)", _greatest="max(_others)"
            )
        )
        .filter("_rows > 1 OR _lane >= 0")
        .groupBy(*keys)
        .agg(
            *aliased_columns(_rows="sum(_rows)", _differ="min(_least) < max(_greatest)")
        )
        .filter("_rows > 1")
    )
    summary_columns = aliased_columns(
        n_repeated_keys="count(*)",
        n_surplus_rows="coalesce(sum(_rows - 1), 0)",
        n_conflicting_keys="count_if(_differ)",
    )
    return duplicates.agg(*summary_columns).select(
        df.selectExpr("count(*)").scalar().alias("n_rows"), "*"
    )


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's name as a new first column."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()),
    )
