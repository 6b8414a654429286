"""Tests for secret detection and redaction. All names, passwords and keys are fake."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import size, spark_partition_id

from galecast.llm.credentials import (
    STRONG_PATTERNS,
    WEAK_PATTERNS,
    find_secrets,
    redact_spans,
)
from galecast.session import setting
from tests.llm.texts import EDGE_CASE_ROWS, collect_multiset, documents

ACCESS = "AKIA" + "TEST" * 4
OPAQUE = "madeUp0Key/" * 3 + "x"
HEX = "0123456789abcdef" * 2
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
LINK_CASES = {
    "user=alice": [],
    "pwd=abc": [],
    f"see {OPAQUE} at https://example.test": [],
    "user=alice at https://example.test": [],
    "user=alice\n\npwd=abc": [],
    "user=alice" + " " * 201 + "pwd=abc": [],
    "user=alice"
    + " " * 200
    + "pwd=abc": [("account", "user=alice"), ("passcode", "pwd=abc")],
    "😀 DB_HOST: db.test:5432\nDB_PASS='a!b'": [
        ("host", "HOST: db.test:5432"),
        ("passcode", "PASS='a!b"),
    ],
    f"{ACCESS} {OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
    "login: bob password=abcdefg": [
        ("account", "login: bob"),
        ("assign", "password=abcdefg"),
    ],
    "sql://bob:abc@example.test/db": [
        ("url", "sql://bob:abc@example.test"),
        ("userinfo", "bob:abc"),
    ],
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_patterns_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = ["token", "PassWord", "api_key", "ſecret", *"==::  \"'\n😀é", "\n\n"]
    fragments += ["abcdef", HEX[:11], "AKIA", "ABCD1234", "user"]
    rows = [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(3000)
    ] + EDGE_CASE_ROWS
    rows += [
        (1, "token=token : abcdefgh"),
        (None, HEX),
        (None, HEX),
        (2, ACCESS[:-1]),
        (2, ACCESS),
        (3, HEX[:23]),
    ]
    actual = (
        find_secrets(documents(spark, rows)).select("doc_id", "text", "spans").collect()
    )
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert {span.kind for row in actual for span in row.spans} >= REFERENCE_RULES.keys()
    for _, text, spans in actual:
        assert [
            (span.kind, span.start, span.end)
            for span in spans
            if span.kind in REFERENCE_RULES
        ] == reference_spans(text)


@pytest.fixture(scope="module")
def linked(spark):
    rows = find_secrets(documents(spark, list(enumerate(LINK_CASES)))).collect()
    return {
        row.text: [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    }


@pytest.mark.parametrize("text", LINK_CASES, ids=range(len(LINK_CASES)))
def test_weak_matches_require_nearby_complementary_match(linked, text):
    assert linked[text] == LINK_CASES[text]


def reference_linked_spans(
    text: str, max_distance: int
) -> tuple[list[tuple[str, int, int]], int]:
    """Compare all candidate pairs and return the spans to report and the number of unlinked candidates."""
    paragraph_breaks = [match.start() for match in re.finditer(r"\n[ \t\r]*\n", text)]
    candidates = [
        (
            rule,
            *match.span(),
            sum(offset <= match.start() for offset in paragraph_breaks),
        )
        for rule in STRONG_PATTERNS + WEAK_PATTERNS
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if re.search(rule.check, match[0], re.ASCII)
    ]
    reported = []
    for rule, start, end, paragraph in candidates:
        nearby_rules = [
            other
            for other, other_start, other_end, other_paragraph in candidates
            if other_paragraph == paragraph
            and max(other_start - end, start - other_end) <= max_distance
        ]
        complementary_rules = [
            other for other in nearby_rules if other.role in rule.needs
        ]
        if not rule.needs or any(
            not other.needs or rule.role in other.needs for other in complementary_rules
        ):
            reported.append((rule.kind, start, end))
    return sorted(reported, key=lambda span: span[1]), len(candidates) - len(reported)


@pytest.mark.parametrize("reach", [0, 9, 200])
def test_interval_join_matches_pairwise_reference(spark, reach):
    rng = random.Random(reach)
    fragments = [
        "user=ann",
        "pwd=abc",
        "token=abcdefg",
        "host=db.test",
        "sql://bob:abc@db.test",
        ACCESS,
        OPAQUE,
        HEX,
    ]
    fragments += [
        "\n",
        "\n\n",
        "\n \n",
        "😀é",
        "word",
        *" ,; ,;",
        " " * 8,
        " " * 95,
        " " * 199,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    actual = find_secrets(
        documents(spark, list(enumerate(texts))), reach=reach
    ).collect()
    total_unlinked = 0
    for row in actual:
        expected, n_unlinked = reference_linked_spans(row.text, reach)
        assert [(span.kind, span.start, span.end) for span in row.spans] == expected
        total_unlinked += n_unlinked
    assert len(actual) == len(texts) and total_unlinked > 100
    assert {span.kind for row in actual for span in row.spans} >= {
        rule.kind for rule in WEAK_PATTERNS
    }


def test_redaction_merges_overlaps_and_handles_many_spans(spark):
    expected_by_text = {
        f'é😀 token = "{HEX}" ß {ACCESS}': 'é😀 #" ß #',
        f"{HEX}{ACCESS} end": "# end",
        "user=ann pwd=abc é " * 20_000: "# # é " * 20_000,
        "Nothing here: fine.": "Nothing here: fine.",
        None: None,
    }
    redacted_df = redact_spans(
        find_secrets(documents(spark, list(enumerate(expected_by_text)))), "#"
    )
    assert collect_multiset(redacted_df, "doc_id", "text") == Counter(
        enumerate(expected_by_text.values())
    )
    assert "Python" not in redacted_df._jdf.queryExecution().executedPlan().toString()
    assert redact_spans(find_secrets(documents(spark, []))).isEmpty()


def test_duplicate_rows_with_secrets_do_not_skew_partitions(spark, no_broadcasts):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        secrets_df = find_secrets(documents(spark, [(None, f"key {HEX}")] * 3000))
        partition_sizes = collect_multiset(
            secrets_df.select(spark_partition_id(), size("spans")), "*"
        )
    assert partition_sizes.total() == 3000 and {
        n_spans for _, n_spans in partition_sizes
    } == {1}
    assert max(partition_sizes.values()) < 3000 / 4
