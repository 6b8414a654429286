"""Reports on the coast-distance and asset rasters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from galecast.functions import hexid
from galecast.operators import rasters
from galecast.operators.hex_hierarchy import get_delivered_cells
from galecast.operators.overlay import regrid
from galecast.operators.quality import union_with_label
from galecast.operators.raster_regions import fill_gaps, find_settlements
from galecast.operators.rasters import (
    ASSETS_RASTER,
    COAST_RASTER,
    get_layer_pixels,
    pixels_to_points,
)
from galecast.plans.geography import build_hexagon_exposure
from galecast.queries.sql_parts import (
    HEXAGONS_CTE,
    PIXELS_CTE,
    containing_countries_cte,
    haversine_km_sql,
)
from galecast.sources.tables import (
    open_tables,
    read_table,
    read_tables,
    create_scratch_store,
)

OVERVIEW_LEVELS = (24, 4, 1)


def resample_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample both rasters to 24, 4 and 1 blocks per degree, summing assets and averaging coast distance."""
    pixels = read_table(spark, data_dir, "raster_pixels")
    blocks_by_layer = {
        raster.layer: rasters.downsample(
            get_layer_pixels(pixels, raster), raster, OVERVIEW_LEVELS
        )
        for raster in (COAST_RASTER, ASSETS_RASTER)
    }
    return union_with_label("layer", blocks_by_layer).withColumnsRenamed(
        {"px_row": "block_row", "px_col": "block_col"}
    )


RESAMPLE_RASTERS_SQL = f"""
WITH {PIXELS_CTE},
levels AS (SELECT *, unnest([24, 4, 1]) AS per_degree, if(layer = 'coast', 24, 120) AS n FROM pixels)
SELECT layer, per_degree, floor(px_row / (n / per_degree))::INT AS block_row,
       floor(px_col / (n / per_degree))::INT AS block_col, count(value) AS n_pixels,
       if(layer = 'coast', avg(value), sum(value)) AS value
FROM levels GROUP BY 1, 2, 3, 4
"""


def regrid_rasters(
    spark: SparkSession, data_dir: str, per_degree: Sequence[int] = (25, 9)
) -> DataFrame:
    """Regrid both rasters to any resolution, weighting by overlap to preserve asset totals and mean distances."""
    pixels = read_table(spark, data_dir, "raster_pixels")
    layers = {}
    for raster in (COAST_RASTER, ASSETS_RASTER):
        layer_pixels = get_layer_pixels(pixels, raster)
        layers[raster.layer] = union_with_label(
            "per_degree", {n: regrid(layer_pixels, raster, n) for n in per_degree}
        )
    return union_with_label("layer", layers)


REGRID_RASTERS_SQL = f"""
WITH {PIXELS_CTE},
sides AS (
    SELECT n, per_degree, i, j::INT AS j,
           (least((i + 1) * per_degree, (j + 1) * n) - greatest(i * per_degree, j * n)) / per_degree AS share
    FROM (SELECT px_row::BIGINT AS i FROM pixels UNION SELECT px_col FROM pixels),
         (VALUES (24), (120)) sources(n), (VALUES (25), (9)) targets(per_degree),
         LATERAL (SELECT i * per_degree // n + unnest([-1, 0, 1, 2]) AS j)
    WHERE share > 0)
SELECT layer, y.per_degree, y.j AS px_row, x.j AS px_col,
       coalesce(sum(y.share * x.share) FILTER (value IS NOT NULL), 0) AS n_pixels,
       sum(y.share * x.share * value) / if(layer = 'coast', n_pixels, 1) AS value
FROM pixels JOIN sides y ON y.i = px_row AND y.n = if(layer = 'coast', 24, 120)
JOIN sides x ON x.i = px_col AND x.n = y.n AND x.per_degree = y.per_degree GROUP BY 1, 2, 3, 4
"""


def exposure_by_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the asset raster to the global hexagons by overlap area, preserving its total."""
    tables = open_tables(spark, data_dir)
    hex_exposure = build_hexagon_exposure(
        create_scratch_store(tables), tables.read("raster_pixels")
    )
    return hex_exposure.selectExpr(
        f"{hexid.format_hex('cell_id')} AS idx", "boundary", "n_pixels", "exposure"
    )


def exposure_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the asset raster by country, giving the denominator for the share of assets at risk."""
    pixels, countries = read_tables(spark, data_dir, "raster_pixels", "countries")
    return rasters.totals_by_country(pixels_to_points(pixels, ASSETS_RASTER), countries)


_ASSETS = f"{PIXELS_CTE}, assets AS (SELECT * FROM pixels WHERE layer = 'assets' AND value IS NOT NULL)"

EXPOSURE_BY_COUNTRY_SQL = f"""
WITH {_ASSETS}, {containing_countries_cte("assets")}
SELECT country_id, iso_a3, count(*) AS n_pixels, count(*) FILTER (value > 0) AS n_built, sum(value) AS exposure
FROM assets LEFT JOIN holder USING (lon, lat) LEFT JOIN countries USING (country_id) GROUP BY ALL
"""


def exposure_by_hex_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the asset raster by nearest delivered hexagon, without dropping or double-counting any value."""
    pixels, hex_cells = read_tables(spark, data_dir, "raster_pixels", "hex_cells")
    totals = rasters.totals_by_nearest_cell(
        pixels_to_points(pixels, ASSETS_RASTER), get_delivered_cells(hex_cells)
    )
    return totals.selectExpr(
        f"coalesce({hexid.format_hex('cell_id')}, 'none') AS idx",
        "n_pixels",
        "exposure",
    )


EXPOSURE_BY_HEX_CELL_SQL = f"""
WITH {_ASSETS}, {HEXAGONS_CTE},
near AS (
    SELECT px_row, px_col, idx, {haversine_km_sql("a.", "h.")} AS km
    FROM assets a JOIN hexagons h ON h.lat BETWEEN a.lat - 0.04 AND a.lat + 0.04
    WHERE km <= 4 QUALIFY km <= min(km) OVER (PARTITION BY px_row, px_col) + 1e-6),
owners AS (SELECT px_row, px_col, min(idx) AS owner FROM near GROUP BY ALL)
SELECT coalesce(owner, 'none') AS idx, count(*) AS n_pixels, sum(value) AS exposure
FROM assets LEFT JOIN owners USING (px_row, px_col) GROUP BY ALL
"""


def exposure_by_global_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the asset raster by hexagon on the global grid used for impact maps."""
    return rasters.totals_by_hexagon(
        pixels_to_points(read_table(spark, data_dir, "raster_pixels"), ASSETS_RASTER)
    )


def settlement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent built-up pixels into settlements and sum their asset values."""
    return find_settlements(
        get_layer_pixels(
            read_table(spark, data_dir, "raster_pixels"), ASSETS_RASTER, "value > 0"
        ),
        ASSETS_RASTER,
    )


def raster_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill no-data regions of the coast-distance raster so that cells inside them get a distance."""
    return fill_gaps(
        get_layer_pixels(read_table(spark, data_dir, "raster_pixels"), COAST_RASTER),
        COAST_RASTER,
    )
