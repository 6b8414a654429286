"""Polygonize selected squares of a global grid, and find the cells inside the resulting multipolygons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from galecast.functions.columns import derived_columns
from galecast.kernels.rings import polygonise_group
from galecast.operators.joins import repartition_by_key
from galecast.operators.polygons import fill_shapes
from galecast.schemas import MULTIPOLYGON
from galecast.sources.scratch import materialize


def polygonize_spans(
    spans: DataFrame, keys: Sequence[str], columns: int, smooth: bool = False
) -> DataFrame:
    """Return one row of `polygons` per key, outlining the squares from `first` to `last` of each grid `row`.

    The grid is `columns` squares wide, with its origin at 180 W and 90 S. Callers aggregate their spans first, so
    group size is bounded by the grid rather than the data volume. A shape that crosses the antimeridian is not
    split and extends past 180 degrees. `smooth` bevels the squares' corners.
    """
    spans = spans.select(*keys, "row", "first", "last")
    schema = StructType(
        [*spans.schema.fields[: len(keys)], StructField("polygons", MULTIPOLYGON)]
    )
    grouped = repartition_by_key(spans, *keys).groupBy(*keys)
    return grouped.applyInArrow(
        lambda group: polygonise_group(group, list(keys), columns, smooth), schema
    )


def find_cells_in_polygons(
    shapes: DataFrame, cells: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the cells inside each key's `polygons`. These may extend past 180 degrees, so lon + 360 is also tested."""
    keyed_shapes = materialize(
        shapes.selectExpr(f"struct({', '.join(keys)}) AS owner", "polygons")
    )
    replicated_cells = cells.withColumnRenamed("lon", "own_lon").withColumns(
        derived_columns(lon="explode(array(own_lon, own_lon + 360))")
    )
    contained_cells = (
        fill_shapes(replicated_cells, keyed_shapes, "owner")
        .drop("lon")
        .withColumnRenamed("own_lon", "lon")
    )
    return contained_cells.select("owner.*", *cells.columns)
