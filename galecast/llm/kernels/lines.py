"""Line-level quality filters and repetition metrics for batches of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from galecast.llm.kernels.text import (
    sizes_to_offsets,
    dictionary_encode,
    matches_regex,
    make_struct_array,
    split_words,
    iter_text_slices,
    sum_by_group,
)

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long, lost_chars long, clean_text string"
)
_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class LineRules:
    """Patterns (RE2 syntax) and thresholds that determine when a line is filtered out.

    Punctuation: the line lacks terminal punctuation, or has more than `max_noise` matches of `noise` per word. A few
    words may follow the last sentence, to allow for a citation or link.
    Navigation: the line matches `menu_entry`, or has multiple separators and more than `max_separators` per word.
    Boilerplate: the line matches `notice` and has at most `max_notice_words` words, or has at least
    `min_repeat_words` words and duplicates an earlier line in the same text.
    """

    sentence_end: str = r"""([.!?…。！？؟।]["'”’»」)\]]*(\s+\S+){0,3}|[:;])[\s\v]*$"""
    noise: str = r"[!?#*$%&<>=~^_]{2,}"
    max_noise: float = 0.3
    menu_entry: str = (
        r"(?i)^\W*(home|menu|search|log ?in|log ?out|sign (in|up|out)|register|next( page)?|previous( page)?"
        r"|back to top|skip to (main )?content|read more|click here|share this|contact us|about us)\W*$"
    )
    separator: str = r"[|•·›→]| [>»/] "
    max_separators: float = 0.15
    notice: str = (
        r"(?i)all rights reserved|©|copyright (\(c\) )?\d{4}|privacy policy|cookie policy|uses? (of )?cookies"
        r"|terms of (use|service)|enable javascript|subscribe to our|lorem ipsum"
    )
    max_notice_words: int = 30
    min_repeat_words: int = 5


def _factorise_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct (left, right) pair, in order of first appearance."""
    return dictionary_encode(left.astype(np.int64) << 32 | right)[1]


def _duplicate_line_mask(lines: pa.Array, text_idx: np.ndarray) -> np.ndarray:
    codes = _factorise_pairs(text_idx, dictionary_encode(lines)[1])
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _repeated_ngram_mask(
    words: pa.Array, text_idx: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the words covered by an n-gram of `window` words that occurs more than once in the same text.

    N-grams are encoded by prefix doubling, which avoids hash collisions. The codes include the text index, so an
    n-gram that spans two texts is always unique.
    """
    codes = _factorise_pairs(text_idx, dictionary_encode(words)[1])
    length = 1
    while length < window:
        step = min(length, window - length)
        codes = _factorise_pairs(codes[:-step], codes[step:])
        length = length + step
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    covered = np.zeros(len(words), bool)
    for offset in range(window):
        covered[starts + offset] = True
    return covered


def _count_matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(lines, pattern).to_numpy()


def _evaluate_line_rules(
    lines: pa.Array, n_words: np.ndarray, is_duplicate: np.ndarray, rules: LineRules
) -> dict[str, np.ndarray]:
    """Return a mask of failing lines for each rule. Lines without words always pass."""
    is_noisy = _count_matches(lines, rules.noise) > rules.max_noise * n_words
    has_many_separators = _count_matches(lines, rules.separator) > np.maximum(
        1, rules.max_separators * n_words
    )
    is_notice = matches_regex(lines, rules.notice) & (n_words <= rules.max_notice_words)
    failures = {
        "punctuation": is_noisy | ~matches_regex(lines, rules.sentence_end),
        "navigation": has_many_separators | matches_regex(lines, rules.menu_entry),
        "boilerplate": is_notice | (is_duplicate & (n_words >= rules.min_repeat_words)),
    }
    return {rule: mask & (n_words > 0) for rule, mask in failures.items()}


def measure_texts(
    batches: Iterator[pa.Array], rules: LineRules, window: int
) -> Iterator[pa.StructArray]:
    """Compute the quality metrics and cleaned text (`METRICS_SCHEMA`) for each text."""
    for texts in iter_text_slices(batches):
        n_texts, line_lists = len(texts), pc.split_pattern(texts, "\n")
        lines, text_idx = (
            line_lists.flatten(),
            pc.list_parent_indices(line_lists).to_numpy(),
        )
        words, word_line_idx = split_words(lines)
        n_words = np.bincount(word_line_idx, minlength=len(lines))
        n_chars = sum_by_group(
            word_line_idx, pc.utf8_length(words).to_numpy(), len(lines)
        )
        is_duplicate = _duplicate_line_mask(lines, text_idx) & (n_words > 0)
        word_text_idx = text_idx[word_line_idx]

        failures = _evaluate_line_rules(lines, n_words, is_duplicate, rules)
        passed = ~np.logical_or.reduce(list(failures.values()))
        clean_lines = pa.ListArray.from_arrays(
            sizes_to_offsets(sum_by_group(text_idx, passed, n_texts)),
            lines.filter(passed),
        )
        yield make_struct_array(
            n_words=sum_by_group(text_idx, n_words, n_texts),
            word_chars=sum_by_group(text_idx, n_chars, n_texts),
            n_symbols=_count_matches(texts, _SYMBOL_PATTERN).astype(np.int64),
            n_dup_lines=sum_by_group(text_idx, is_duplicate, n_texts),
            n_repeat_words=sum_by_group(
                word_text_idx,
                _repeated_ngram_mask(words, word_text_idx, window),
                n_texts,
            ),
            **{
                f"n_{rule}_lines": sum_by_group(text_idx, mask, n_texts)
                for rule, mask in failures.items()
            },
            lost_chars=sum_by_group(text_idx, n_chars * ~passed, n_texts),
            clean_text=pc.binary_join(clean_lines, "\n"),
        )
