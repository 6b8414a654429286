"""Hierarchical best-fit bin packing of documents into training sequences.

Each partition packs its own pieces, and nearly full bins are finalized without a shuffle. Underfull bins are merged
up a tree: each node repacks its children's bins as items, until the root is reached.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    crc32,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from galecast.llm.frames import (
    limit_arrow_batch_size,
    unique_column_name,
    text_or_empty,
)
from galecast.llm.kernels.bins import (
    PIECE_SCHEMA,
    PLACEMENT_SCHEMA,
    cut_documents,
    pack_leaf,
    place_items,
)
from galecast.llm.tokenizing import make_document_encoder
from galecast.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]
PlacementFn = Callable[[pa.Table], pa.Table]


def split_into_pieces(docs: DataFrame, capacity: int) -> DataFrame:
    """Split the packed `ids` from `with_token_ids` into pieces that fit in a sequence, one row per piece.

    Only documents longer than `capacity` are split; the first piece holds the remainder and the others are full. Adds
    or overwrites the columns `piece` (zero-based), `start` and `length`. Null or empty ids produce no pieces.
    """
    n_tokens = expr("length(ids) div 4")
    end_col = unique_column_name(docs, "_stop")
    end_offsets = sequence(
        pmod(n_tokens - 1, lit(capacity)) + 1, n_tokens, lit(capacity).cast("long")
    )
    start = greatest(col(end_col) - capacity, lit(0))
    length = col(end_col) - start
    piece_cols = {
        "piece": expr(f"int(({end_col} - 1) div {capacity})"),
        "start": start,
        "length": length,
        "ids": substring("ids", (4 * start + 1).cast("int"), (4 * length).cast("int")),
    }
    return (
        docs.withColumn(end_col, explode(when(n_tokens > 0, end_offsets)))
        .withColumns(piece_cols)
        .drop(end_col)
    )


@dataclass(frozen=True)
class MergeTreeConfig:
    """Settings for the tree that merges underfull bins.

    A bin is final once its fill ratio reaches `nearly_full`. Each node merges `fan_in` children, in salt buckets of
    about `node_items` bins.
    """

    nearly_full: float = 0.99
    fan_in: int = 16
    node_items: int = 1 << 16

    def __post_init__(self):
        if self.fan_in < 2:
            raise ValueError("A node must merge at least two others")

    def placer(self, capacity: int) -> PlacementFn:
        return partial(
            place_items, capacity=capacity, full=ceil(self.nearly_full * capacity)
        )


def _pack_leaves(
    df: DataFrame,
    to_items: Callable[[Batches], Batches],
    row_schema: StructType,
    place: PlacementFn,
) -> DataFrame:
    """Convert each partition's rows to (`size`, `row`) items and pack them into bins within the partition."""
    item_schema = (
        StructType()
        .add("size", "long")
        .add("row", row_schema)
        .add("node", "long")
        .add("item", "long")
    )
    schema = StructType(
        [*item_schema, *StructType.fromDDL(PLACEMENT_SCHEMA)]
    ).toNullable()
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: pack_leaf(to_items(batches), place), schema)


def _merge_level(
    placements: DataFrame, capacity: int, config: MergeTreeConfig
) -> tuple[DataFrame, bool]:
    """Repack a level's open bins as items of their parent nodes. Return the new level and whether it is the root.

    Oversized nodes are split into salt buckets. Two bins can only merge if one is at most half full, and best fit
    leaves at most one such bin per run. Those bins are therefore rare, and all go to their node's first bucket.
    """
    open_bins = placements.filter("open_fill IS NOT NULL AND item = bin")
    items = open_bins.selectExpr(
        f"node div {config.fan_in} AS node", "item", "open_fill AS size"
    )
    max_node_id, max_items = (
        items.groupBy("node").count().agg(F.max("node"), F.max("count")).first()
    )
    n_salts = ceil((max_items or 1) / config.node_items)
    place = config.placer(capacity)
    salted = items.withColumn(
        "lane",
        expr(f"if(2 * size <= {capacity}, 0, pmod(xxhash64(node, item), {n_salts}))"),
    )
    schema = f"node long, item long, size long, lane long, {PLACEMENT_SCHEMA}"
    merged = salted.groupBy("node", "lane").applyInArrow(
        lambda group: place(group.sort_by("item")), schema
    )
    return materialize(merged), not max_node_id


def _merge_to_root(
    leaves: DataFrame, capacity: int, config: MergeTreeConfig
) -> DataFrame:
    """Merge open bins up to the root and return the fields of each `row` with its final `sequence_id` and `offset`."""
    leaves = level = materialize(leaves)
    levels, is_root = [], False
    while not is_root:
        level, is_root = _merge_level(level, capacity, config)
        levels.append(level)

    bin_to_root = levels.pop().selectExpr(
        "item AS bin", "bin AS root", "shift AS root_shift"
    )
    for level in reversed(levels):
        bin_to_root = level.join(bin_to_root, "bin", "left").selectExpr(
            "item AS bin",
            "coalesce(root, bin) AS root",
            "shift + coalesce(root_shift, 0) AS root_shift",
        )
    finalized = leaves.filter("open_fill IS NULL").select("row", "bin", "shift")
    remapped = leaves.filter("open_fill IS NOT NULL").join(bin_to_root, "bin")
    placements = finalized.union(
        remapped.selectExpr("row", "root", "root_shift + shift")
    )
    row = (
        col("row")
        .withField("sequence_id", col("bin"))
        .withField("offset", col("shift"))
    )
    return placements.select(row.alias("row")).select("row.*")


def pack_pieces(
    pieces: DataFrame, capacity: int, config: MergeTreeConfig = MergeTreeConfig()
) -> DataFrame:
    """Assign each row of `length` tokens a `sequence_id` and an `offset`, leaving no gaps within a sequence.

    Underfull bins are merged up the tree until they are nearly full or have been repacked at the root. Each level is
    materialized before use, so task retries cannot change the assigned ids.

    Every row, including duplicates, is placed exactly once, and rows of equal length are placed in input order. A
    null length is treated as 0; a length above `capacity` is an error. All other columns are preserved, but existing
    `sequence_id` and `offset` columns are overwritten. Empty input produces empty output.
    """
    items = pieces.select(
        coalesce(col("length").cast("long"), lit(0)).alias("size"),
        struct("*").alias("row"),
    )
    return _merge_to_root(
        _pack_leaves(items, iter, pieces.schema, config.placer(capacity)),
        capacity,
        config,
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str | Path,
    end_id: int,
    capacity: int,
    config: MergeTreeConfig = MergeTreeConfig(),
    *,
    keep_ids: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Fuse `with_token_ids`, `split_into_pieces` and `pack_pieces` into one pass, using one Python worker per task.

    Each piece has `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id` and `offset`. `keep_ids` adds the
    packed `ids` without affecting placement. Null or empty text is encoded as just `end_id`. Every row is packed,
    including those with null or duplicate ids. Other columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    split_docs = partial(
        cut_documents,
        encode=make_document_encoder(tokenizer, end_id),
        capacity=capacity,
    )
    leaves = _pack_leaves(
        texts, split_docs, StructType.fromDDL(PIECE_SCHEMA), config.placer(capacity)
    )
    with_crc = col("row").withField("ids_crc32", crc32("row.ids"))
    packed = _merge_to_root(
        leaves.withColumn("row", with_crc if keep_ids else with_crc.dropFields("ids")),
        capacity,
        config,
    )
    return packed.selectExpr("* EXCEPT (ids)", "ids") if keep_ids else packed


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its pieces' packed `ids` concatenated in order and their start `offsets`.

    A sequence's `ids` are null if any piece's are null. Pieces with equal offsets are ordered by `ids`, and duplicate
    rows are kept. Other columns are ignored, and empty input produces empty output.
    """
    pieces = packed.groupBy("sequence_id").agg(
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    )
    concat_expr = (
        "aggregate(pieces.ids, binary(''), (sequence, ids) -> concat(sequence, ids))"
    )
    return pieces.selectExpr(
        "sequence_id", f"{concat_expr} AS ids", "pieces.offset AS offsets"
    )
