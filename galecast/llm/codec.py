"""Shared DataFrame API for tokenizers that support both encoding and decoding."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from galecast.llm.frames import make_arrow_udf, text_or_empty, with_struct_fields
from galecast.llm.kernels.tokens import round_trips


class TokenCodec:
    """Encodes a task's text batches to token ids, and decodes id lists to values of the SQL type `decoded_type`.

    Both operations work row by row without a shuffle. Text is never truncated, duplicate rows get the same result,
    empty input gives empty output, and output columns replace existing columns of the same name.
    """

    def __init__(
        self,
        encode: Callable[[Iterable[pa.Array]], Iterator[pa.ListArray]],
        decode: Callable[[pa.ListArray], pa.Array],
        decoded_type: str,
    ):
        self._encode = encode
        self._decode = decode
        self._decoded_type = decoded_type

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `ids`, an array of integer token ids. Null or empty text gives an empty array."""
        encode_udf = make_arrow_udf(self._encode, "array<int>")
        return with_struct_fields(
            docs, struct(encode_udf(text_or_empty(text_col)).alias("ids"))
        )

    def decode(self, docs: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Decode token ids into `decoded`. Null arrays, null ids and out-of-vocabulary ids decode as empty."""
        decode_udf = make_arrow_udf(partial(map, self._decode), self._decoded_type)
        return with_struct_fields(
            docs,
            struct(decode_udf(col(ids_col).try_cast("array<int>")).alias("decoded")),
        )

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Run `encode` and then `decode` in a single UDF, using one Python worker per task instead of two."""
        kernel = partial(round_trips, encode=self._encode, decode=self._decode)
        round_trip_udf = make_arrow_udf(
            kernel, f"ids array<int>, decoded {self._decoded_type}"
        )
        return with_struct_fields(docs, round_trip_udf(text_or_empty(text_col)))
