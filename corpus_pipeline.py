"""Pipeline from raw documents to packed training sequences: clean, classify, deduplicate, redact and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus's Parquet tables. All but the
last preserve the input columns, including nulls, regardless of their names. Every stage handles texts of any length
without truncation and returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from galecast.llm import queries
from galecast.llm.cleaning import clean_lines
from galecast.llm.credentials import find_secrets, redact_spans
from galecast.llm.simhash import drop_near_duplicates
from galecast.sources.scratch import materialize


def _to_working_frame(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the original row in a struct to avoid column name collisions with operators."""
    return docs.select("doc_id", "text", struct("*").alias("original"))


def _restore_columns(docs: DataFrame) -> DataFrame:
    """Restore the original columns with the updated text, recomputing `n_chars` where the text changed."""
    row = col("original").withField("text", col("text"))
    if "n_chars" in docs.schema["original"].dataType.names:
        text_changed = col("text") != col("original.text")
        row = row.withField(
            "n_chars",
            when(text_changed, length("text")).otherwise(col("original.n_chars")),
        )
    return docs.select(row.alias("row")).select("row.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines, then drop documents that are too short, repetitive or degraded by the line removal.

    Null and empty texts count as too short. Rows are evaluated independently, so duplicate rows and null ids are kept.
    """
    return _restore_columns(
        clean_lines(_to_working_frame(docs))
        .filter("kept")
        .withColumn("text", col("clean_text"))
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents by quality score. The classifier trains on the raw corpus, which still has negative examples.

    The threshold is inclusive. Null and empty texts get the intercept's score, and duplicate rows get equal scores.
    """
    scored_df = queries.quality_classifier(spark, sf_dir).score(
        _to_working_frame(docs), queries.QUALITY_THRESHOLD
    )
    return _restore_columns(scored_df.filter("predicted = 1"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Null ids sort last, identical rows collapse to one, and null and empty texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a redaction marker, without dropping any documents.

    Null and empty texts, duplicate rows and null ids are preserved.
    """
    return _restore_columns(redact_spans(find_secrets(_to_working_frame(docs))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence.

    A null or empty text yields only the end token. Duplicate rows and rows with a null id are each packed separately.
    """
    return queries.training_sequences(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared scratch storage."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
