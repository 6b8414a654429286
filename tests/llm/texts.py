"""Synthetic documents and reference implementations for the corpus tests."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from tokenizers import Tokenizer

from galecast.llm.tokenizing import get_vocabulary_path

_SYLLABLES = ["ka", "lo", "mi", "ren", "su", "ta", "vé", "win", "zo", "ßu", "ña", "or"]
_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """score predicted ids decoded kept clean_text n_words n_tokens spans span doc row key uses start end offset
    piece item node size bin shift host path rule verdict template purity shape bad pages fingerprint component first
    word count label id vector shard block rank original pos col a.b
    _record _key _hot _cold _doc _spans _stop _copy""".split()


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, up to three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\v\f\r "),
    (903, "one"),
    (904, "Two WORDS"),
    (905, "İstanbul ΣΑΣ Ǆ é 😀𝒳 日本語、テスト。 a  b  \u3000c \x00\x1c\x85 d"),
    (906, "it's  we'll\n\n\nI'M <|endoftext|> 12345 3.14, e.g., x.,y...  \r\n end \n"),
    (907, generate_prose(907, 150_000)),
    (908, "z" * 5000),
    (909, generate_prose(909)),
    (909, generate_prose(909)),
    (909, generate_prose(910)),
    (None, generate_prose(911)),
    (None, None),
    (-3, generate_prose(912)),
]


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, plus conflicting columns that are null in about half the rows."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return add_conflicting_columns(spark.createDataFrame(table).repartition(partitions))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    sentinel = when(F.hash(df.columns[0]) % 2 == 0, "mine")
    return df.select("*", *(sentinel.alias(name) for name in CONFLICTING_COLUMNS))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def reference_token_ids(tokenizer_name: str, texts, end_id: int) -> list[list[int]]:
    """Encode each full text with the `tokenizers` library and append `end_id`."""
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]
