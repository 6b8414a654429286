import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from galecast.llm.cleaning import clean_lines
from galecast.llm.kernels.lines import LineRules, measure_texts
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_prose,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "a\n", "é#", "\n", "\v", "b a a a "])
        ).map("".join),
        min_size=1,
    )
)
def test_counts_do_not_cross_document_boundaries(texts):
    (metrics,) = measure_texts([pa.array(texts)], LineRules(), 8)
    assert [
        tuple(row[name] for name in COUNT_COLUMNS) for row in metrics.to_pylist()
    ] == list(map(plain_counts, texts))


def test_edge_case_rows_match_reference_counts(spark):
    cleaned_df = clean_lines(documents(spark, EDGE_CASE_ROWS))
    assert collect_multiset(cleaned_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (doc_id, *plain_counts(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_multiset(
        cleaned_df.filter("kept AND clean_text = text"), "doc_id"
    ) == {(907,): 1, (909,): 3, (None,): 1, (-3,): 1}
    assert clean_lines(documents(spark, [])).isEmpty()


def test_removes_failing_lines_and_preserves_remaining_text(spark):
    body = generate_prose(1, 400) + "\n\nA claim needs a source. [12]"
    invalid_lines = [
        "Home | News | Sport | Weather.",
        "Skip to content",
        "BUY!! NOW!! CHEAP!!",
        "All rights reserved.",
    ]
    text = "\n".join(
        [*invalid_lines[:2], body, *invalid_lines[2:], body.split("\n")[0]]
    )
    (row,) = clean_lines(documents(spark, [(1, text)])).collect()
    assert (
        row.n_punctuation_lines,
        row.n_navigation_lines,
        row.n_boilerplate_lines,
    ) == (2, 2, 2)
    assert row.kept and row.clean_text == body


def test_document_acceptance_thresholds_are_inclusive(spark):
    def make_text(n_valid_words: int, n_invalid_words: int) -> str:
        return (
            " ".join(f"{n:03}." for n in range(n_valid_words))
            + "\n"
            + " ".join(f"{n:03}x" for n in range(n_invalid_words))
        )

    rows = [
        (1, make_text(70, 30)),
        (2, make_text(69, 31)),
        (3, make_text(20, 0)),
        (4, make_text(19, 0)),
        (5, "Round and round. " * 30),
    ]
    expected = {
        (1, False, True),
        (2, False, False),
        (3, False, True),
        (4, True, False),
        (5, True, False),
    }
    assert (
        set(
            collect_multiset(
                clean_lines(documents(spark, rows)), "doc_id", "base_failed", "kept"
            )
        )
        == expected
    )


def reference_rule_failures(
    line: str, previous_lines: list[str], rules: LineRules
) -> tuple[bool, bool, bool]:
    """Return whether the line fails the punctuation, navigation and boilerplate rules, respectively."""
    if not (n_words := len(split_words(line))):
        return False, False, False
    n_noise_matches, n_separators = (
        len(re.findall(pattern, line)) for pattern in (rules.noise, rules.separator)
    )
    has_sentence_end, is_menu_entry, has_notice = (
        bool(re.search(p, line))
        for p in (rules.sentence_end, rules.menu_entry, rules.notice)
    )
    return (
        not has_sentence_end or n_noise_matches > rules.max_noise * n_words,
        is_menu_entry or n_separators > max(1, rules.max_separators * n_words),
        has_notice
        and n_words <= rules.max_notice_words
        or line in previous_lines
        and n_words >= rules.min_repeat_words,
    )


_PHRASES = [
    "It rained all day long.",
    "word",
    "Home",
    "|",
    "»",
    "!!!",
    "$$",
    "privacy policy",
    "so:",
    "\n",
    "\n",
    "\n",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(_PHRASES), max_size=20).map(" ".join),
        min_size=1,
        max_size=3,
    )
)
def test_line_rules_match_per_line_reference(texts):
    (metrics,) = measure_texts([pa.array(texts)], LineRules(), 8)
    for text, actual in zip(texts, metrics.to_pylist()):
        lines = text.split("\n")
        failures = [
            reference_rule_failures(line, lines[:index], LineRules())
            for index, line in enumerate(lines)
        ]
        counts = [
            actual[f"n_{rule}_lines"]
            for rule in ("punctuation", "navigation", "boilerplate")
        ]
        assert counts == list(map(sum, zip(*failures)))
        assert actual["clean_text"] == "\n".join(
            line for line, failed in zip(lines, failures) if not any(failed)
        )
