"""Encode documents as token ids. Tokenizer files are read on the driver and serialised with the tasks."""

import os
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from galecast.llm.frames import make_arrow_udf, text_or_empty, with_struct_fields
from galecast.llm.kernels.tokens import DocumentEncoder, encode_documents


def get_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to `filename` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / filename


def make_document_encoder(tokenizer: str | Path, end_id: int) -> DocumentEncoder:
    """Create the encoder used by `with_token_ids`, for tasks that process the token ids further."""
    return partial(
        encode_documents,
        definition=Path(tokenizer).read_text(encoding="utf-8"),
        end_id=end_id,
    )


def with_token_ids(
    docs: DataFrame, tokenizer: str | Path, end_id: int, text_col: str = "text"
) -> DataFrame:
    """Tokenise the text using a `tokenizers` JSON file, adding the `n_tokens` and `ids` columns.

    `ids` holds the token ids followed by `end_id`, as little-endian 32-bit integers. No other special tokens are added,
    and special token strings in the input are treated as plain text. Text is never truncated. Null or empty text is
    encoded as just `end_id`. Existing columns with the same names are replaced.
    """
    encode_udf = make_arrow_udf(
        make_document_encoder(tokenizer, end_id), "n_tokens long, ids binary"
    )
    return with_struct_fields(docs, encode_udf(text_or_empty(text_col)))
