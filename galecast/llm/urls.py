"""URL filtering with rules and a learned tree of path templates, using only built-in Spark functions.

Each host is the root of a tree whose branches are path segments. Variable segments become wildcards, sibling branches
with statistically indistinguishable labels are merged, and a template is blocked when its fraction of bad labels
exceeds a threshold. A few labelled pages can thus classify all pages that share their template.

The tree is stored as one row per segment of each distinct URL pattern, and a node is identified by the cumulative hash
of the segments leading to it. No step iterates over depths or collects a whole host into one task.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from galecast.functions.columns import derived_columns, double_literal, aliased_columns
from galecast.llm.frames import text_or_empty, skew_safe_left_join
from galecast.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Keywords that indicate gambling, adult or spam sites when they appear as whole words in a host name.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HEX_ID_PATTERN = r"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){4}[0-9a-fA-F]{8}|[0-9a-fA-F]{16,}+)(?![0-9A-Za-z])"
_HIDDEN_HTML_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
_ANCHOR_PATTERN = r"(?is)<a\b.*?(?:</a\s*>|\z)"
_LABEL_AGGREGATES = {"labelled": "sum(labelled)", "bad": "sum(bad)"}


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url"
) -> DataFrame:
    """Add each URL's `host` and `path`, plus the longest matching `rule` and its `verdict` (both null if none matches).

    The host follows the first `://` and ends at `/`, `?` or `#`, with A-Z lowercased. The path ends at `?` or `#`.
    Both are empty if the URL is null or has no `://`. Among rules of equal length, the first listed takes precedence.
    Existing columns with the same names are replaced.
    """
    host, path = (
        regexp_extract(text_or_empty(url_col), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    rule_name = verdict = when(lit(False), "")
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        rule_name = rule_name.when(is_match, rule.host + rule.path)
        verdict = verdict.when(is_match, rule.verdict)
    return parsed.withColumns({"rule": rule_name, "verdict": verdict})


def seed_labels(spam_words: Sequence[str] = SPAM_WORDS) -> Column:
    """Derive weak labels from `apply_rules` output: the rule's verdict if any, else bad for a spam host, else null."""
    is_spam_host = arrays_overlap(
        split("host", "[^a-z]+"), array(*map(lit, spam_words))
    )
    return coalesce(col("verdict") == BLOCK, when(is_spam_host, True))


def content_labels(
    html_col: str = "html", min_letters: int = 200, min_letter_ratio: float = 0.6
) -> Column:
    """Label a page bad if it has thin content or is mostly links, digits and punctuation, and good otherwise.

    A page is bad if its letter count outside links is below `min_letters`, or below `min_letter_ratio` of its visible
    text length, including whitespace. Null HTML gives a null label.
    """

    def strip_tags(html: Column) -> Column:
        return regexp_replace(html, "<[^<>]*+>", "")

    body = regexp_replace(col(html_col), _HIDDEN_HTML_PATTERN, "")
    n_letters = length(
        regexp_replace(
            strip_tags(regexp_replace(body, _ANCHOR_PATTERN, "")),
            r"[^\p{L}\p{M}]++",
            "",
        )
    )
    visible_length = length(regexp_replace(strip_tags(body), r"\s{2,}+", " "))
    return n_letters < greatest(min_letter_ratio * visible_length, lit(min_letters))


def _url_pattern() -> Column:
    """Return the host and normalised path, with empty segments removed and hex ids and numbers replaced by wildcards."""
    path = regexp_replace(
        regexp_replace("path", _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return concat("host", regexp_replace(path, r"/(?=/|\z)", ""))


def _aggregate_by_key(df: DataFrame, key: str, **aggregates: str) -> DataFrame:
    return df.groupBy(*aliased_columns(key=key)).agg(
        *aliased_columns(uses="count(*)", **aggregates)
    )


def _wildcard_rare_segments(segments: DataFrame, min_support: int) -> DataFrame:
    """Replace a segment with `*` if fewer than `min_support` of its host's pages have it at that depth."""
    segment_key = "xxhash64(site, depth, segment)"
    frequent_segments = materialize(
        _aggregate_by_key(segments, segment_key, support="sum(pages)").filter(
            f"support >= {min_support}"
        )
    )
    with_support = skew_safe_left_join(
        segments, expr(segment_key), frequent_segments, col("shape")
    )
    return with_support.withColumns(
        derived_columns(segment="if(depth > 0 AND support IS NULL, '*', segment)")
    ).drop("support")


def _merge_similar_branches(segments: DataFrame, z_score: float) -> DataFrame:
    """Replace a branch with `*` if a two-proportion z-test cannot distinguish its labels from those of its siblings."""
    segment_hash = "xxhash64(depth, segment)"
    nodes = segments.withColumns(
        derived_columns(
            node=f"bit_xor({segment_hash}) OVER (PARTITION BY shape ORDER BY depth)"
        )
    )
    segments = materialize(
        nodes.withColumns(derived_columns(parent=f"node ^ {segment_hash}"))
    )
    branches = _aggregate_by_key(
        segments.filter("depth > 0"), "node", parent="min(parent)", **_LABEL_AGGREGATES
    ).filter("labelled > 0")
    parent_stats = materialize(
        _aggregate_by_key(
            branches,
            "parent",
            fork_labelled="sum(labelled)",
            share="sum(bad) / sum(labelled)",
        )
    )
    variance = "labelled * share * (1 - share) * (1 - labelled / fork_labelled)"
    is_similar = f"labelled < fork_labelled AND pow(bad - labelled * share, 2) <= {double_literal(z_score**2)} * {variance}"
    similar_branches = skew_safe_left_join(
        branches, col("parent"), parent_stats, col("key")
    ).filter(is_similar)
    wildcards = materialize(similar_branches.selectExpr("key", "uses", "'*' AS merged"))
    merged = skew_safe_left_join(segments, col("node"), wildcards, col("shape"))
    return merged.withColumn("segment", coalesce("merged", "segment"))


def _learn_templates(
    pages: DataFrame, is_bad: Column, min_support: int, z_score: float, smoothing: float
) -> DataFrame:
    """Build a lookup table of the `template` and `purity` for each URL pattern."""
    pattern_counts = pages.groupBy(_url_pattern().alias("text")).agg(
        count("*").alias("pages"),
        count(is_bad).alias("labelled"),
        count_if(is_bad).alias("bad"),
    )
    segments = (
        materialize(pattern_counts)
        .withColumns(
            derived_columns(
                shape="xxhash64(text)", site="xxhash64(substring_index(text, '/', 1))"
            )
        )
        .selectExpr(
            "* EXCEPT (text)", "posexplode(split(text, '/')) AS (depth, segment)"
        )
    )
    segments = _merge_similar_branches(
        _wildcard_rare_segments(segments, min_support), z_score
    )
    template = (
        "array_join(sort_array(collect_list(struct(depth, segment))).segment, '/')"
    )
    pattern_templates = materialize(
        segments.groupBy("shape", "pages", "labelled", "bad").agg(
            *aliased_columns(template=template)
        )
    )
    purity = f"(sum(bad) + {double_literal(smoothing)}) / (sum(labelled) + {double_literal(2 * smoothing)})"
    purities = materialize(
        _aggregate_by_key(pattern_templates, "xxhash64(template)", purity=purity)
    )
    scored_patterns = skew_safe_left_join(
        pattern_templates, xxhash64("template"), purities, col("shape")
    )
    return materialize(
        scored_patterns.selectExpr(
            "shape AS key", "pages AS uses", "template", "purity"
        )
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column,
    *,
    min_support: int = 3,
    z_score: float = 1.96,
    smoothing: float = 1.0,
    max_purity: float = 0.8,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Add the `apply_rules` columns and each page's `template` and `purity`, and fill in missing verdicts.

    `is_bad` is true, false or null (unlabelled) for each page, and may reference the `apply_rules` columns. Purity is
    the template's fraction of bad labels after adding a pseudocount of `smoothing` to each class, so it is 0.5 with no
    labels. A page that matches no rule is blocked only if its purity is strictly greater than `max_purity`.

    All rows are returned, and duplicate rows are counted individually. URLs that are null or have no host share the
    empty template. Path depth is unlimited, existing columns with the same names are replaced, and empty input gives
    empty output. URL patterns and nodes are identified by 64-bit hashes.
    """
    if smoothing <= 0:
        raise ValueError("Smoothing must be positive")
    pages_with_rules = apply_rules(pages, rules, url_col)
    templates = _learn_templates(
        pages_with_rules, is_bad, min_support, z_score, smoothing
    )
    scored_pages = skew_safe_left_join(
        pages_with_rules, xxhash64(_url_pattern()), templates, struct(id_col, url_col)
    )
    return scored_pages.withColumn(
        "verdict",
        coalesce("verdict", when(col("purity") > max_purity, BLOCK), lit(ALLOW)),
    )
