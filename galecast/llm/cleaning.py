"""Line-level cleaning: remove non-prose lines, then reject documents that lose too much text."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from galecast.llm.frames import make_arrow_udf, text_or_empty, with_struct_fields
from galecast.llm.kernels.lines import METRICS_SCHEMA, LineRules, measure_texts


def clean_lines(
    docs: DataFrame,
    rules: LineRules = LineRules(),
    *,
    max_lost_percent: int = 30,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    repeat_window: int = 8,
    text_col: str = "text",
) -> DataFrame:
    """Apply the punctuation, navigation and boilerplate rules to every line, in one pass without a shuffle.

    Words are delimited by ASCII whitespace. These columns are added, replacing any of the same name:

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` (words in a repeated n-gram of length
      `repeat_window`) describe the original text; `base_failed` is true if it is too short or repetitive;
    - `n_punctuation_lines`, `n_navigation_lines` and `n_boilerplate_lines` count the lines that fail each rule;
    - `clean_text` is the text without those lines, and `lost_chars` is the number of word characters removed;
    - `kept` is true unless `base_failed` is true or more than `max_lost_percent` of the word characters were removed.

    Rows are evaluated independently, so duplicate rows get the same result. Null text is treated as empty: its counts
    are zero and `kept` is false. Text is never truncated, and empty input gives empty output.
    """
    metrics_udf = make_arrow_udf(
        partial(measure_texts, rules=rules, window=repeat_window), METRICS_SCHEMA
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    within_loss_limit = 100 * col("lost_chars") <= max_lost_percent * col("word_chars")
    return (
        with_struct_fields(docs, metrics_udf(text_or_empty(text_col)))
        .withColumn("base_failed", (n_words < min_words) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & within_loss_limit)
    )
