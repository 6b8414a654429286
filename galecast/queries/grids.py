"""Reports on hexagon lists and country covers, and trial grid builds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from galecast.domain import HEX_RESOLUTION
from galecast.functions import hexid
from galecast.functions.columns import derived_columns
from galecast.operators import hex_hierarchy
from galecast.operators.hex_fill import fill_with_hexagons
from galecast.operators.hex_geometry import with_centre, with_hex_cell
from galecast.operators.quality import union_with_label
from galecast.plans import geography
from galecast.queries.sql_parts import (
    EDGES_CTE,
    HEXAGONS_CTE,
    PENTAGON_BASES,
    PIXELS_CTE,
    containing_countries_cte,
    valid_ids_cte,
)
from galecast.sources.hex_lists import read_hex_list
from galecast.sources.tables import (
    open_tables,
    read_table,
    read_tables,
    create_scratch_store,
)

_IDX = f"{hexid.format_hex('cell_id')} AS idx"


def square_grid_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the square grid: one point per coast-distance pixel, with its cell id and country."""
    tables = open_tables(spark, data_dir)
    return geography.build_square_grid(
        create_scratch_store(tables),
        tables.read("raster_pixels"),
        tables.read("countries"),
    )


SQUARE_GRID_BUILD_SQL = f"""
WITH {PIXELS_CTE}, coast AS (SELECT * FROM pixels WHERE layer = 'coast' AND value IS NOT NULL), {containing_countries_cte("coast")}
SELECT px_row::BIGINT * 8640 + px_col AS cell_id, lon, lat, value AS dist_coast, country_id
FROM coast LEFT JOIN holder USING (lon, lat)
"""


HEX_GRID_SQL = f"""
WITH {HEXAGONS_CTE}, {PIXELS_CTE}, {containing_countries_cte("hexagons")}
SELECT cell_id, idx, h.lon, h.lat, value AS dist_coast, country_id
FROM hexagons h LEFT JOIN holder USING (lon, lat)
LEFT JOIN pixels ON layer = 'coast' AND px_row = floor((h.lat + 90) * 24) AND px_col = floor((h.lon + 180) * 24)
"""


def world_hex_grid_build(
    spark: SparkSession, data_dir: str, resolution: int = HEX_RESOLUTION
) -> DataFrame:
    """Build and save the global hexagon grid, and return it in compacted form per country and for the open sea."""
    tables = open_tables(spark, data_dir)
    store = create_scratch_store(tables, "countries")
    countries = geography.build_world_grid(
        store, tables.read("raster_pixels"), resolution
    )
    return hex_hierarchy.describe_covers(
        store.read("grid_cells"), countries.filter("n_cells > 0"), resolution
    )


def exposure_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new grid's exposure table by summing assets to 150 arc seconds and sampling at each cell's centre."""
    tables = open_tables(spark, data_dir)
    cells = hex_hierarchy.get_delivered_cells(tables.read("hex_cells"))
    return geography.build_exposure(
        create_scratch_store(tables), cells, tables.read("raster_pixels")
    )


EXPOSURE_BUILD_SQL = f"""
WITH {PIXELS_CTE}, {HEXAGONS_CTE}
SELECT cell_id, sum(value) AS exposure
FROM hexagons h LEFT JOIN pixels
  ON layer = 'assets' AND floor(px_row / 5) = floor((h.lat + 90) * 24) AND floor(px_col / 5) = floor((h.lon + 180) * 24)
GROUP BY cell_id
"""


def hex_grid_enumerate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every hexagon of the global grid to a file, and report how many have been delivered per base cell."""
    tables = open_tables(spark, data_dir)
    hex_list = read_hex_list(
        spark, geography.list_world_cells(create_scratch_store(tables))
    )
    world_ids = hex_list.selectExpr(f"{hexid.parse_hex_unchecked('idx')} AS cell_id")
    return hex_hierarchy.compute_delivery_progress(
        world_ids, hex_hierarchy.get_delivered_ids(tables.read("hex_cells"))
    )


HEX_GRID_ENUMERATE_SQL = f"""
WITH {HEXAGONS_CTE},
paths AS (
    SELECT range AS digits, ltrim(printf('%o', range), '0') AS octal
    FROM range(1 << 18) WHERE NOT contains(octal, '7')),
world AS (
    SELECT base, (134::BIGINT << 52) + (base << 45) + (digits << 27) + (1 << 27) - 1 AS cell_id
    FROM (SELECT *, unnest(range(122)) AS base FROM paths)
    WHERE NOT (base IN {PENTAGON_BASES} AND starts_with(octal, '1')))
SELECT base::INT AS base_cell, count(*) AS n_cells, lower(hex(min(cell_id))) AS first_idx,
       lower(hex(max(cell_id))) AS last_idx, count(idx) AS n_delivered
FROM world LEFT JOIN hexagons USING (cell_id) GROUP BY base
"""


def hex_cell_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centre and boundary of each delivered hexagon id on the global icosahedral grid."""
    tables = open_tables(spark, data_dir)
    shapes = geography.build_hex_shapes(
        create_scratch_store(tables),
        hex_hierarchy.get_delivered_ids(tables.read("hex_cells")),
    )
    return shapes.selectExpr("cell_id", _IDX, "lon", "lat", "boundary")


def hex_index_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each grid cell and track point by its containing global hexagon, without a lookup table of centres.

    `point_id` is the cell id or the track id. Rows without valid coordinates get a null hexagon.
    """
    cells, points = read_tables(spark, data_dir, "grid_cells", "track_points")
    positions = {
        "grid_cells": cells.selectExpr(
            "cell_id AS point_id",
            "cast(NULL AS TIMESTAMP_NTZ) AS valid_time",
            "lon",
            "lat",
        ),
        "track_points": points.selectExpr(
            "track_id AS point_id", "valid_time", "lon", "lat"
        ),
    }
    indexed = with_hex_cell(union_with_label("source", positions), "map_cell")
    return indexed.withColumns(derived_columns(idx=hexid.format_hex("map_cell")))


def compact_hex_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the delivered hexagons into the smallest equivalent mixed-resolution set."""
    compacted = hex_hierarchy.compact_cells(
        hex_hierarchy.get_delivered_ids(read_table(spark, data_dir, "hex_cells"))
    )
    return compacted.selectExpr(
        _IDX, f"{hexid.resolution('cell_id')} AS resolution", "n_cells"
    )


def _ancestor_sql(cell: str, level: str) -> str:
    return f"(({cell} - (((({cell} >> 52) & 15) - {level}) << 52)) | ((1::BIGINT << (45 - 3 * {level})) - 1))"


def _compaction_sql(cells: str) -> str:
    """Build the `level_0` CTE, which compacts `cells` (`owner`, `cell_id`).

    Each complete set of siblings is replaced by its parent, one resolution at a time.
    """
    ctes = [
        f"level_6 AS (SELECT owner, cell_id, 6 AS resolution, 1::BIGINT AS n_cells FROM {cells})"
    ]
    for level in range(5, -1, -1):
        ctes.append(f"""families_{level} AS (
    SELECT *, {_ancestor_sql("cell_id", str(level))} AS parent,
           count(*) FILTER (resolution = {level + 1}) OVER (PARTITION BY owner, parent) = if(
               ((parent >> 45) & 127) IN {PENTAGON_BASES} AND (parent % (1::BIGINT << 45)) >> {45 - 3 * level} = 0, 6, 7
           ) AS complete
    FROM level_{level + 1}),
level_{level} AS (
    SELECT owner, if(complete, parent, f.cell_id) AS cell_id, if(complete, {level}, f.resolution) AS resolution,
           sum(n_cells)::BIGINT AS n_cells
    FROM families_{level} f GROUP BY 1, 2, 3)""")
    return ",\n".join(ctes)


COMPACT_HEX_CELLS_SQL = f"""
WITH {HEXAGONS_CTE}, {_compaction_sql("(SELECT 0 AS owner, cell_id FROM hexagons)")}
SELECT lower(hex(cell_id)) AS idx, resolution, n_cells FROM level_0
"""


def country_cover_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each country's compacted cover from the delivered hexagons and return the updated country table."""
    tables = open_tables(spark, data_dir)
    cells = hex_hierarchy.get_delivered_cells(tables.read("hex_cells"))
    countries = geography.update_covers(
        create_scratch_store(tables, "countries"), cells
    )
    return countries.selectExpr(
        "country_id", "iso_a3", "n_cells", "n_cells > 0 AS updated", "cover"
    )


COUNTRY_COVER_BUILD_SQL = f"""
WITH {HEXAGONS_CTE}, {containing_countries_cte("hexagons")},
{_compaction_sql("(SELECT country_id AS owner, cell_id FROM hexagons JOIN holds USING (lon, lat))")},
fresh AS (
    SELECT owner AS country_id, sum(n_cells)::BIGINT AS n, list(lower(hex(cell_id)) ORDER BY cell_id) AS ids
    FROM level_0 GROUP BY owner)
SELECT country_id, iso_a3, coalesce(n, 0) AS n_cells, n IS NOT NULL AS updated, coalesce(ids, cover) AS cover
FROM countries LEFT JOIN fresh USING (country_id)
"""


def country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the countries of the delivered hexagons in the stored covers, without any geometry operations."""
    hex_cells, countries = read_tables(spark, data_dir, "hex_cells", "countries")
    matches = hex_hierarchy.join_countries_by_cover(
        hex_hierarchy.get_delivered_ids(hex_cells), countries
    )
    return matches.selectExpr(
        _IDX, "country_id", "iso_a3", f"{hexid.format_hex('matched_id')} AS matched_idx"
    )


COUNTRY_LOOKUP_SQL = f"""
WITH {HEXAGONS_CTE}, {valid_ids_cte("entries", "(SELECT country_id, iso_a3, unnest(cover) AS idx FROM countries)")}
SELECT h.idx, country_id, iso_a3, arg_max(e.idx, e.resolution) AS matched_idx
FROM hexagons h
JOIN entries e ON e.resolution <= 6 AND e.cell_id = {_ancestor_sql("h.cell_id", "least(e.resolution, 6)")}
GROUP BY ALL
"""


def cover_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by the size of their stored cover, to inspect the compaction."""
    return hex_hierarchy.rank_by_cover_size(read_table(spark, data_dir, "countries"))


COVER_SIZES_SQL = """
SELECT country_id, iso_a3, len(cover)::INT AS n_entries,
       (row_number() OVER (ORDER BY len(cover) NULLS LAST, country_id))::INT AS position
FROM countries
"""


def polygon_hex_fill(
    spark: SparkSession, data_dir: str, resolutions: Sequence[int] = (6, 7)
) -> DataFrame:
    """Compute each country's compacted cover on the global hexagon grid at each resolution, using only its borders.

    A cell has the same centre as its descendant with the lowest id.
    """
    covers = fill_with_hexagons(
        read_table(spark, data_dir, "countries"), "country_id", resolutions
    )
    covers_with_centres = with_centre(covers, finest=max(resolutions))
    return covers_with_centres.selectExpr(
        "fill_resolution", "country_id", _IDX, "n_cells", "lon", "lat"
    )


def country_mask(spark: SparkSession, data_dir: str, per_degree: int = 24) -> DataFrame:
    """Rasterize all countries into a global mask of pixel spans, using only their borders."""
    store = create_scratch_store(open_tables(spark, data_dir), "countries")
    return geography.build_country_mask(store, per_degree).drop("per_degree")


# Ray casting: for each pixel centre within a polygon's extent on its row, count the edge crossings to the east.
COUNTRY_MASK_SQL = f"""
WITH {EDGES_CTE},
lines AS (SELECT range::INT AS px_row, (range + 0.5e0) / 24 - 90 AS y FROM range(4320)),
crossings AS (
    SELECT px_row, country_id, list(s.lon + (y - s.lat) * (n.lon - s.lon) / (n.lat - s.lat)) AS xs
    FROM lines JOIN edges ON s.lat <= y AND y < n.lat GROUP BY px_row, country_id, part),
candidates AS (
    SELECT *, unnest(range(((list_min(xs) + 180) * 24)::INT - 1, ((list_max(xs) + 180) * 24)::INT + 1))::INT AS px_col
    FROM crossings),
held AS (
    SELECT px_row, px_col, min(country_id) AS country_id FROM candidates
    WHERE px_col BETWEEN 0 AND 8639 AND len([x FOR x IN xs IF x > (px_col + 0.5e0) / 24 - 180]) % 2 = 1 GROUP BY ALL),
runs AS (SELECT *, px_col - row_number() OVER (PARTITION BY px_row, country_id ORDER BY px_col) AS run FROM held)
SELECT px_row, min(px_col) AS first_col, max(px_col) AS last_col, country_id FROM runs GROUP BY px_row, country_id, run
"""
