"""Id-based operations on sets of hexagons: validation, enumeration, compaction and containment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last

from galecast.domain import HEX_RESOLUTION
from galecast.functions import hexid
from galecast.functions.columns import (
    derived_columns,
    pushdown_barrier,
    is_finite,
    aliased_columns,
)
from galecast.operators.joins import broadcast_if_small
from galecast.operators.numbering import number_rows

_IDS_PER_TASK = 20_000_000
_HAS_CENTRE = f"({is_finite('lon')} AND {is_finite('lat')})"


def parse_cell_ids(df: DataFrame, input_col: str = "idx") -> DataFrame:
    """Parse a hexadecimal string column into `cell_id`, which is null for invalid ids."""
    parsed = df.select("*", pushdown_barrier(cell_id=hexid.parse_hex(input_col)))
    return parsed.withColumns(
        derived_columns(cell_id=f"if({hexid.is_valid('cell_id')}, cell_id, NULL)")
    )


def build_id_report(lines: DataFrame) -> DataFrame:
    """Report each distinct id string with its line count and, if valid, its parsed id and bit fields."""
    counts = lines.groupBy(*aliased_columns(idx=hexid.normalise_text("idx"))).agg(
        *aliased_columns(n_lines="count(*)")
    )
    return parse_cell_ids(counts.filter("idx NOT IN ('', 'idx')")).selectExpr(
        "idx",
        "n_lines",
        "cell_id IS NOT NULL AS is_valid",
        "cell_id",
        f"{hexid.resolution('cell_id')} AS resolution",
        f"{hexid.base_cell('cell_id')} AS base_cell",
    )


def _filter_by_resolution(delivery: DataFrame, resolution: int) -> DataFrame:
    parsed = delivery.select("*", pushdown_barrier(cell_id=hexid.parse_hex("idx")))
    return parsed.filter(
        f"{hexid.resolution('cell_id')} = {resolution} AND {hexid.is_valid('cell_id')}"
    )


def get_delivered_ids(
    delivery: DataFrame, resolution: int = HEX_RESOLUTION
) -> DataFrame:
    """Return the distinct valid `cell_id` values in a delivery."""
    return _filter_by_resolution(delivery, resolution).select("cell_id").distinct()


def get_delivered_cells(
    delivery: DataFrame, resolution: int = HEX_RESOLUTION
) -> DataFrame:
    """Deduplicate the valid cells in a delivery, keeping the smallest finite (`lon`, `lat`) centre for each."""
    valid_cells = _filter_by_resolution(delivery.filter(_HAS_CENTRE), resolution)
    return (
        valid_cells.groupBy("cell_id")
        .agg(*aliased_columns(at="min(struct(lon, lat))"))
        .selectExpr("cell_id", "at.*")
    )


def get_rejected_ids(
    delivery: DataFrame, resolution: int = HEX_RESOLUTION
) -> DataFrame:
    """Return the delivered rows that fail validation, with the rejection `reason`."""
    reason = (
        "CASE WHEN cell_id IS NULL THEN 'invalid_id'"
        f" WHEN {hexid.resolution('cell_id')} != {resolution} THEN 'other_resolution'"
        f" WHEN {_HAS_CENTRE} IS NOT TRUE THEN 'no_centre' END"
    )
    return (
        parse_cell_ids(delivery)
        .select(*delivery.columns, pushdown_barrier(reason=reason))
        .filter("reason IS NOT NULL")
    )


def enumerate_cells(spark: SparkSession, resolution: int = HEX_RESOLUTION) -> DataFrame:
    """Generate all 2 + 120 * 7^resolution cell ids at a resolution by counting in base 7."""
    ids_per_base_cell = 7**resolution
    total = hexid.BASE_CELLS * ids_per_base_cell
    num_partitions = max(spark.sparkContext.defaultParallelism, total // _IDS_PER_TASK)
    digits = " | ".join(
        [
            "0L",
            *(
                f"shiftleft(id DIV {7**position}L % 7, {3 * position})"
                for position in range(resolution)
            ),
        ]
    )
    return (
        spark.range(0, total, numPartitions=num_partitions)
        .selectExpr(f"id DIV {ids_per_base_cell}L AS base", f"{digits} AS digits")
        .filter(
            f"base NOT IN {hexid.PENTAGONS} OR {hexid.leading_digit('digits')} != 1"
        )
        .selectExpr(f"{hexid.build_cell_id('base', 'digits', resolution)} AS cell_id")
    )


def compute_delivery_progress(all_cells: DataFrame, delivered: DataFrame) -> DataFrame:
    """Compute the expected cell count, id range and delivered cell count per base cell."""
    base_cell = aliased_columns(base_cell=hexid.base_cell("cell_id"))
    expected_counts = all_cells.groupBy(*base_cell).agg(
        *aliased_columns(
            n_cells="count(*)",
            first_idx=hexid.format_hex("min(cell_id)"),
            last_idx=hexid.format_hex("max(cell_id)"),
        )
    )
    delivered_counts = delivered.groupBy(*base_cell).agg(
        *aliased_columns(n_delivered="count(*)")
    )
    return expected_counts.join(delivered_counts, "base_cell", "left").fillna(
        0, ["n_delivered"]
    )


def compact_cells(
    cells: DataFrame, keys: Sequence[str] = (), resolution: int = HEX_RESOLUTION
) -> DataFrame:
    """Compact each key's distinct cells into a minimal set of mixed-resolution ids, each with its `n_cells`.

    Cells are first aggregated into one bitmask per parent, and those with a missing sibling are returned unchanged. An
    ancestor is full when its count equals its total number of descendants, so one aggregation handles all other levels.
    A full cell is kept unless all its siblings are also full.
    """
    if resolution == 0:
        return cells.selectExpr(*keys, "cell_id", "1L AS n_cells")
    level = hexid.resolution("cell_id")
    sibling_count = (
        f"count(*) OVER (PARTITION BY {', '.join([*keys, 'level', 'parent'])})"
    )
    is_full = f"n_cells = {hexid.descendant_count('cell_id', resolution)}"
    parent_masks = (
        cells.selectExpr(
            *keys,
            f"{hexid.ancestor('cell_id', resolution - 1)} AS parent",
            "cell_id AS child",
        )
        .groupBy(*keys, *aliased_columns(cell_id="parent"))
        .agg(
            *aliased_columns(
                digits=f"bit_or(shiftleft(1, int({hexid.digit('child', resolution)})))"
            )
        )
        .withColumns(derived_columns(n_cells="bigint(bit_count(digits))"))
    )
    unmerged_cells = (
        parent_masks.filter(f"NOT ({is_full})")
        .withColumns(derived_columns(digit="explode(sequence(0L, 6L))"))
        .filter("getbit(digits, int(digit)) = 1")
        .selectExpr(
            *keys,
            f"{hexid.child('cell_id', resolution, 'digit')} AS cell_id",
            "1L AS n_cells",
        )
    )
    return unmerged_cells.unionByName(
        parent_masks.filter(is_full)
        .selectExpr(
            *keys,
            "n_cells",
            f"explode({hexid.cell_and_ancestors('cell_id', resolution - 1)}) AS cell_id",
        )
        .groupBy(*keys, "cell_id")
        .agg(*aliased_columns(n_cells="sum(n_cells)"))
        .filter(is_full)
        .withColumns(
            derived_columns(
                level=level, parent=hexid.ancestor("cell_id", "greatest(level - 1, 0)")
            )
        )
        .withColumns(derived_columns(siblings=sibling_count))
        .filter(f"level = 0 OR siblings < {hexid.descendant_count('parent', 'level')}")
        .select(*keys, "cell_id", "n_cells")
    )


def compact_disjoint_cells(
    cells: DataFrame, keys: Sequence[str], resolution: hexid.Level
) -> DataFrame:
    """Compact mixed-resolution cells like `compact_cells`, without expanding them. No cell may be another's ancestor."""
    level = hexid.resolution("cell_id")
    n_cells = hexid.descendant_count("cell_id", resolution)
    parent = f"if({level} > 0, {hexid.ancestor('cell_id', f'{level} - 1')}, NULL)"
    cell_counts = cells.selectExpr(*keys, "cell_id", f"{n_cells} AS n_cells")
    parent_counts = cell_counts.groupBy(*keys, *aliased_columns(parent=parent)).agg(
        *aliased_columns(n_cells="sum(n_cells)")
    )
    full_ancestors = (
        parent_counts.withColumns(
            derived_columns(
                coarser=f"explode(sequence(0, {hexid.resolution('parent')}))"
            )
        )
        .groupBy(*keys, *aliased_columns(cell_id=hexid.ancestor("parent", "coarser")))
        .agg(*aliased_columns(n_cells="sum(n_cells)"))
        .filter(f"n_cells = {n_cells}")
    )
    full_parents = full_ancestors.selectExpr(*keys, "cell_id AS parent")
    compacted = (
        cell_counts.unionByName(full_ancestors)
        .withColumns(derived_columns(parent=parent))
        .join(full_parents, [*keys, "parent"], "left_anti")
    )
    return compacted.drop("parent")


def describe_covers(
    cells: DataFrame, countries: DataFrame, resolution: int = HEX_RESOLUTION
) -> DataFrame:
    """Summarize the whole grid as country cover entries plus the compacted cells that belong to no country.

    Each `idx` has its cell count, the count of cells with a distance to coast, and the attributes of its lowest `cell_id`.
    """
    country_entries = countries.selectExpr(
        "country_id AS cover_country", "explode(cover) AS idx"
    )
    entries = country_entries.selectExpr(
        "cover_country", f"{hexid.parse_hex_unchecked('idx')} AS entry"
    ).unionByName(
        compact_cells(cells.filter("country_id IS NULL"), (), resolution).selectExpr(
            "cell_id AS entry"
        ),
        allowMissingColumns=True,
    )
    min_cell_exprs = {
        column: f"min_by({column}, cell_id)"
        for column in ("lon", "lat", "dist_coast", "country_id")
    }
    return (
        cells.withColumns(
            derived_columns(
                entry=f"explode({hexid.cell_and_ancestors('cell_id', resolution)})"
            )
        )
        .join(broadcast_if_small(entries), "entry")
        .groupBy("cover_country", "entry")
        .agg(
            *aliased_columns(
                n_cells="count(*)", n_with_dist="count(dist_coast)", **min_cell_exprs
            )
        )
        .selectExpr(
            "cover_country",
            f"{hexid.format_hex('entry')} AS idx",
            "n_cells",
            "n_with_dist",
            *min_cell_exprs,
        )
    )


def collect_covers(compacted: DataFrame, key: str) -> DataFrame:
    """Collect each key's compacted cells into a `cover` of sorted hex strings. Its size scales with perimeter, not area."""
    cover = f"sort_array(collect_list({hexid.format_hex('cell_id')}))"
    return compacted.groupBy(key).agg(
        *aliased_columns(n_cells="sum(n_cells)", cover=cover)
    )


def build_covers(
    cells: DataFrame, key: str, resolution: int = HEX_RESOLUTION
) -> DataFrame:
    """Compact each key's distinct cells at `resolution` and aggregate them with `collect_covers`."""
    return collect_covers(compact_cells(cells, [key], resolution), key)


def join_countries_by_cover(
    cells: DataFrame, countries: DataFrame, resolution: int = HEX_RESOLUTION
) -> DataFrame:
    """Join each cell to every country whose cover contains it or an ancestor. `matched_id` is the finest matching entry."""
    entries = (
        countries.selectExpr("country_id", "iso_a3", "explode(cover) AS entry")
        .select(
            "country_id", "iso_a3", pushdown_barrier(entry_id=hexid.parse_hex("entry"))
        )
        .distinct()
    )
    return (
        cells.selectExpr(
            "cell_id",
            f"explode({hexid.cell_and_ancestors('cell_id', resolution)}) AS entry_id",
        )
        .join(broadcast_if_small(entries), "entry_id")
        .groupBy("cell_id", "country_id", "iso_a3")
        .agg(*aliased_columns(matched_id="max(entry_id)"))
    )


def rank_by_cover_size(countries: DataFrame) -> DataFrame:
    """Rank countries by ascending cover size, with null covers last."""
    sizes = countries.selectExpr(
        "country_id", "iso_a3", "array_size(cover) AS n_entries"
    )
    ranked = number_rows(
        sizes, [asc_nulls_last("n_entries"), asc("country_id")], "position"
    )
    return ranked.withColumns(derived_columns(position="int(position)"))
