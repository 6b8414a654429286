"""Report queries that take `(spark, data_dir)` and run the operators on Parquet tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    posexplode,
    sha2,
    size,
    transform,
)

from galecast.llm.byte_bpe import ByteBpeTokenizer, read_ranks
from galecast.llm.classifier import QualityClassifier, train_classifier
from galecast.llm.cleaning import clean_lines
from galecast.llm.credentials import STRONG_PATTERNS, find_secrets
from galecast.llm.kernels.postings import Bm25
from galecast.llm.language_model import train_language_model
from galecast.llm.lexical_search import search_documents
from galecast.llm.neighbours import build_index
from galecast.llm.packing import pack_documents
from galecast.llm.sentence_pieces import SentencePieceBpeTokenizer
from galecast.llm.simhash import near_duplicate_groups
from galecast.llm.token_index import write_token_index
from galecast.llm.tokenizing import get_vocabulary_path
from galecast.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    content_labels,
    classify_urls,
    seed_labels,
)
from galecast.llm.whitening import (
    scaled_squared_deviation,
    fit_whitening,
    is_finite_vector,
)
from galecast.sources.scratch import materialize, scratch_folder

END_ID = 2
SEQUENCE_TOKENS = 1024
QUALITY_THRESHOLD = 0.7
SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 3
WHITENED_COMPONENTS = 8
BENCHMARK_RANKING = Bm25(k1_tenths=8, b_percent=90)
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(n_folds: int) -> Column:
    """Flag one in `n_folds` documents as held out from training, based on a checksum of the id."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2).alias("held_out")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of every fiftieth one."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(embeddings.filter("vec_id % 50 = 0"), k=5)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of strong-pattern matches, and all spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    strong_kinds = [pattern.kind for pattern in STRONG_PATTERNS]
    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to its URL template's label from rules, spam hosts and content."""
    is_bad = coalesce(seed_labels(), content_labels())
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES, is_bad
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the labelled documents, holding out a quarter of them."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out(4))
    return train_classifier(read_corpus_table(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    scored = quality_classifier(spark, data_dir).score(
        read_corpus_table(spark, data_dir), QUALITY_THRESHOLD
    )
    return scored.select("doc_id", _is_held_out(4), "score", "predicted")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    tokenizer = ByteBpeTokenizer(
        read_ranks(get_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    )
    return tokenizer.round_trip(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, whether it is kept, and removed-line statistics."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    removal_cols = [
        "n_punctuation_lines",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "lost_chars",
    ]
    return clean_lines(read_corpus_table(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", *removal_cols
    )


def token_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token shards to scratch space, and read back each document's offset, length and checksum."""
    tokenizer_path = get_vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    output_dir = scratch_folder(spark, "tokens")
    index = write_token_index(
        read_corpus_table(spark, data_dir),
        f"{output_dir}/shards",
        tokenizer_path,
        END_ID,
    )
    return index.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = True
) -> DataFrame:
    """Tokenize and pack documents into training sequences, returning each piece with its checksum and position."""
    tokenizer_path = get_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    return pack_documents(
        docs, tokenizer_path, END_ID, SEQUENCE_TOKENS, keep_ids=keep_ids
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence id and offset of every document piece."""
    return training_sequences(
        read_corpus_table(spark, data_dir), tokenizer_dir, keep_ids=False
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on the corpus with one seventh held out."""
    docs = read_corpus_table(spark, data_dir)
    model = train_language_model(docs.filter(~_is_held_out(7)))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        _is_held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning digests of the token ids and the decoded text."""
    tokenizer = SentencePieceBpeTokenizer(
        get_vocabulary_path("piece_bpe_32k.model", tokenizer_dir).read_bytes()
    )
    return tokenizer.round_trip(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten embeddings along the top eight principal components, reporting explained variance and two sanity checks.

    Values are first quantized to integers with a large offset, so `deviation` is exact and centring errors are exposed.
    """
    valid = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(col("embedding"))
    )
    quantize_expr = (
        "transform(embedding, c -> try_add(floor(1024 * double(c)), 100000))"
    )
    quantized = materialize(valid.selectExpr("vec_id", f"{quantize_expr} AS x"))
    model = fit_whitening(quantized, WHITENED_COMPONENTS, vector_col="x")
    compatible = quantized.filter(model.fits(col("x")))
    whitened = model.transform(
        compatible.withColumn("deviation", scaled_squared_deviation(compatible, "x")),
        "x",
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained), "place").alias("explained"),
        lit(model.identity_error(whitened)).alias("identity_error"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents for each benchmark item, to help detect benchmark contamination."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return search_documents(
        read_corpus_table(spark, data_dir), items, 10, BENCHMARK_RANKING
    )


_TERMS_SQL = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"""
BENCHMARK_MATCHES_SQL = f"""
WITH counts AS (SELECT *, count(*) AS tf FROM (SELECT doc_id, unnest({_TERMS_SQL}) AS term FROM documents) GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS length FROM counts GROUP BY ALL),
corpus AS (SELECT count(*) AS n_docs, sum(length) AS n_terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts, corpus GROUP BY term, n_docs),
wanted AS (SELECT DISTINCT * FROM (SELECT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark)),
scores AS (
    SELECT item_id, doc_id,
           sum(weight * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * length * n_docs // n_terms))))::BIGINT AS score
    FROM wanted JOIN weights USING (term) JOIN counts USING (term) JOIN lengths USING (doc_id), corpus GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
