"""Credential detection and redaction using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are distinctive enough to
be reported wherever they match. Weak patterns, such as a username, a short password or a host, are reported only when
an interval join finds a complementary match nearby in the same paragraph.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from galecast.functions.columns import derived_columns, aliased_columns
from galecast.llm.frames import unique_column_name, text_or_empty
from galecast.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
_SPAN_SCHEMA = "struct<start: long, order: int, kind: string, end: long, start_byte: long, end_byte: long>"


@dataclass(frozen=True)
class SpanPattern:
    """A detection rule whose spans are the leftmost non-overlapping matches of the Java regex `pattern`.

    `pattern` must never match the empty string. A match is dropped unless the `check` regex is found in it. The rule
    is weak if it `needs` a nearby match with one of the listed roles. `hints` is a substring prefilter: text that
    contains none of them cannot match and is not searched.
    """

    kind: str
    role: str
    pattern: str
    check: str = ""
    needs: tuple[str, ...] = ()
    hints: tuple[str, ...] = ("",)


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_LONG_VALUE_PATTERN = r"""[^:=]*+[:=]\x20*+["']?+[A-Za-z0-9+/_.=-]{6}"""
_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_OPERATORS = (":", "=")

STRONG_PATTERNS = (
    SpanPattern(
        "assign",
        SECRET,
        rf"(?i:{_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        f"^{_LONG_VALUE_PATTERN}",
        hints=_ASSIGNMENT_OPERATORS,
    ),
    SpanPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", hints=("AKIA",)),
    SpanPattern("hex", SECRET, r"[0-9a-f]{24,}"),
)
WEAK_PATTERNS = (
    SpanPattern(
        "account",
        IDENTIFIER,
        rf"(?<![A-Za-z])(?i:user(?:_?name|[ _]?id)?|uid|login|(?:client|app|account|key)_?s?id){_ASSIGNMENT_PATTERN}[\w@.+-]{{2,}}",
        needs=(SECRET,),
        hints=_ASSIGNMENT_OPERATORS,
    ),
    SpanPattern(
        "passcode",
        SECRET,
        rf"""(?<![A-Za-z])(?i:{_SECRET_NAME_PATTERN}|pass(?:phrase)?|pwd|pin){_ASSIGNMENT_PATTERN}[^\s"';,]{{3,}}""",
        check=f"^(?!(?i:{_SECRET_NAME_PATTERN}){_LONG_VALUE_PATTERN}[A-Za-z0-9+/_.=-]*$)",
        needs=(IDENTIFIER, ENDPOINT),
        hints=_ASSIGNMENT_OPERATORS,
    ),
    SpanPattern(
        "userinfo",
        SECRET,
        r"(?<=://)[^\s:/@]*+:[^\s/@]++(?=@)",
        needs=(ENDPOINT,),
        hints=("://",),
    ),
    SpanPattern(
        "opaque",
        SECRET,
        r"(?<![\w+/.-])[\w+/-]{20,}+={0,2}",
        check=r"^(?!//)(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])",
        needs=(IDENTIFIER,),
    ),
    SpanPattern(
        "url",
        ENDPOINT,
        r"""(?<![A-Za-z+])[A-Za-z+]++://[^\s/?#"'<>,;]+""",
        needs=(SECRET,),
        hints=("://",),
    ),
    SpanPattern(
        "host",
        ENDPOINT,
        rf"(?<![A-Za-z])(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]++(?!://)(?::[0-9]+)?",
        needs=(SECRET,),
        hints=_ASSIGNMENT_OPERATORS,
    ),
)
_PARAGRAPH_BREAK = SpanPattern("paragraph break", "", r"\n[ \t\r]*+\n")


def _contains_any(text: Column, hints: Sequence[str]) -> Column:
    return reduce(or_, map(text.contains, hints))


def _may_contain_secret(text: Column, rules: Sequence[SpanPattern]) -> Column:
    """Build a predicate for text that matches a strong rule, or two weak rules that need each other's roles."""
    weak_rules = [rule for rule in rules if rule.needs]
    rule_groups = [(rule,) for rule in rules if not rule.needs]
    rule_groups += [
        (a, b)
        for a, b in combinations(weak_rules, 2)
        if a.role in b.needs and b.role in a.needs
    ]
    # Group the regex searches by shared hints, so that most texts skip most searches.
    searches_by_hints = defaultdict(list)
    for group in rule_groups:
        hints = max(rule.hints for rule in group)
        searches_by_hints[hints].append(
            reduce(and_, (text.rlike(rule.pattern) for rule in group))
        )
    predicates = (
        _contains_any(text, hints) & reduce(or_, searches)
        for hints, searches in searches_by_hints.items()
    )
    return reduce(or_, predicates, lit(False))


def _matches(text: Column, rule: SpanPattern, order: int) -> Column:
    """Return one struct per match, with its length and the length of the gap since the previous match."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        return struct(
            lit(order).alias("order"),
            lit(rule.kind).alias("kind"),
            lit(rule.role).alias("role"),
            array(*map(lit, rule.needs)).cast("array<string>").alias("needs"),
            match.rlike(rule.check).alias("passed"),
            length(match).alias("chars"),
            octet_length(match).alias("bytes"),
            length(gap).alias("gap_chars"),
            octet_length(gap).alias("gap_bytes"),
        )

    target = when(_contains_any(text, rule.hints), text).otherwise("")
    return zip_with(
        regexp_extract_all(target, lit(rule.pattern), 0),
        split(target, rule.pattern),
        build_match_struct,
    )


def _find_candidate_spans(texts: DataFrame, rules: Sequence[SpanPattern]) -> DataFrame:
    """Find every match in each `doc`'s `text`. Offsets are cumulative sums, so the cost is linear in text length."""
    all_matches = concat(
        *(
            _matches(col("text"), rule, order)
            for order, rule in enumerate([*rules, _PARAGRAPH_BREAK])
        )
    )
    matches = (
        texts.select("doc", posexplode(all_matches))
        .select("doc", "pos", "col.*")
        .filter("chars IS NOT NULL")
    )
    window = "OVER (PARTITION BY doc, order ORDER BY pos)"
    end_offsets = derived_columns(
        end=f"sum(gap_chars + chars) {window}",
        end_byte=f"sum(gap_bytes + bytes) {window}",
    )
    return (
        matches.repartition("doc")
        .withColumns(end_offsets)
        .withColumns(
            derived_columns(start="end - chars", start_byte="end_byte - bytes")
        )
        .withColumns(
            derived_columns(
                scope=f"count_if(order = {len(rules)}) OVER (PARTITION BY doc ORDER BY start)"
            )
        )
        .filter(f"passed AND order < {len(rules)}")
        .selectExpr(
            "doc",
            "scope",
            "role",
            "needs",
            "struct(start, order, kind, end, start_byte, end_byte) AS span",
        )
    )


def _filter_linked_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Return the weak candidates that have a partner within `reach` characters in the same paragraph.

    A partner has a role that the candidate needs, and is either strong or needs the candidate's role in turn.
    Both sides of the interval join are binned by offset, so each candidate is compared only with nearby matches,
    however many the document contains.
    """

    def explode_bins(margin: int) -> list[Column]:
        first, last = (
            f"(span.{bound}) div {reach + 1}"
            for bound in (f"start - {margin}", f"end + {margin}")
        )
        return aliased_columns(stretch=f"explode(sequence({first}, {last}))")

    weak = (
        candidates.filter("size(needs) > 0").select("*", *explode_bins(0)).alias("weak")
    )
    partners = candidates.select("*", *explode_bins(reach)).alias("partner")
    join_condition = expr(
        "weak.doc = partner.doc AND weak.scope = partner.scope AND weak.stretch = partner.stretch "
        "AND array_contains(weak.needs, partner.role) "
        "AND (size(partner.needs) = 0 OR array_contains(partner.needs, weak.role)) "
        f"AND partner.span.start <= weak.span.end + {reach} AND weak.span.start <= partner.span.end + {reach}"
    )
    return weak.join(partners.hint("merge"), join_condition, "left_semi")


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SpanPattern] = STRONG_PATTERNS + WEAK_PATTERNS,
    *,
    reach: int = 200,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the `spans` column with the strong matches and linked weak matches in the full text.

    A span has a `kind`, and a `start` and exclusive `end` in code points and in bytes. Spans may overlap, and are
    sorted by start and then by the `order` of their rules. Only rows that may contain a span are shuffled. These are
    materialised with a surrogate key, so duplicate ids or rows cannot cause partition skew.

    Null or empty text has no spans. Every row is returned and evaluated independently, including duplicate rows and
    rows with null or duplicate ids. Empty input gives empty output.
    """
    text = text_or_empty(text_col)
    key = unique_column_name(docs, "_doc")
    spans_col = unique_column_name(docs, "_spans")
    may_match = _may_contain_secret(text, rules)
    flagged = materialize(
        docs.filter(may_match).withColumn(key, monotonically_increasing_id())
    )
    candidates = materialize(
        _find_candidate_spans(
            flagged.select(col(key).alias("doc"), text.alias("text")), rules
        )
    )
    confirmed = candidates.filter("size(needs) = 0").select("doc", "span")
    confirmed = confirmed.union(
        _filter_linked_candidates(candidates, reach).select("doc", "span")
    )

    empty_spans = array().cast(f"array<{_SPAN_SCHEMA}>")
    spans = confirmed.groupBy(col("doc").alias(key)).agg(
        sort_array(collect_set("span")).alias(spans_col)
    )
    joined = flagged.join(spans, key, "left").withColumn(
        "spans", coalesce(spans_col, empty_spans)
    )
    return joined.drop(key, spans_col).union(
        docs.filter(~may_match).withColumn("spans", empty_spans)
    )


def redact_spans(
    docs: DataFrame, marker: str = "[REDACTED]", text_col: str = "text"
) -> DataFrame:
    """Replace the `spans` from `find_secrets` with `marker`, merging overlapping or adjacent spans.

    Text without spans, including null text, is left unchanged.
    """
    # With starts and ends sorted independently, the unredacted gaps run exactly from each end to the next start.
    starts = array_prepend(sort_array("spans.end_byte"), lit(0).cast("long"))
    stops = array_append(col("spans.start_byte"), octet_length(text_col).cast("long"))
    gaps = F.filter(
        zip_with(
            starts,
            stops,
            lambda start, stop: struct(
                start.alias("start"), (stop - start).alias("size")
            ),
        ),
        lambda gap, index: (gap["size"] > 0) | (index == 0) | (index == size("spans")),
    )

    def redact(data: Column) -> Column:
        segments = transform(
            gaps,
            lambda gap: substring(
                data, (gap["start"] + 1).cast("int"), gap["size"].cast("int")
            ),
        )
        return array_join(segments.cast("array<string>"), marker)

    # Passing the bytes as a lambda argument encodes the text once instead of once per gap.
    redacted = transform(array(text_or_empty(text_col).cast("binary")), redact)[0]
    return docs.withColumn(
        text_col, when(size("spans") > 0, redacted).otherwise(col(text_col))
    )
