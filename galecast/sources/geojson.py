"""GeoJSON I/O. Output is newline-delimited so that it is splittable; input may also be a FeatureCollection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, ltrim
from pyspark.sql.types import ArrayType, StructType

from galecast.functions.columns import pushdown_barrier, aliased_columns, named_struct
from galecast.functions.geotext import feature_json
from galecast.schemas import LONG, TEXT, make_struct_type

COUNTRY_PROPERTIES = make_struct_type(country_id=LONG, iso_a3=TEXT, iso_n3=TEXT)


def write_features(
    df: DataFrame,
    folder: str,
    geometry_expr: str,
    properties: list[str],
    **extra_partitions: str,
) -> None:
    """Write one feature per row to a new folder, partitioned by `basetime` if that column is present.

    `geometry_expr` is a SQL expression for the geometry's JSON, such as one built by `geotext.geometry_json`.
    `extra_partitions` maps additional partition columns to SQL expressions.
    """
    partition_exprs = (
        {"basetime": "basetime"} if "basetime" in df.columns else {}
    ) | extra_partitions
    features_df = df.select(
        *aliased_columns(
            **partition_exprs, feature=feature_json(geometry_expr, properties)
        )
    )
    features_df.hint("rebalance", *partition_exprs).write.partitionBy(
        list(partition_exprs)
    ).text(folder)


def read_features(
    spark: SparkSession, folder: str, properties_schema: StructType
) -> DataFrame:
    """Read each feature's properties as columns, followed by its raw JSON line as `feature`."""
    lines_df = spark.read.option("recursiveFileLookup", True).text(str(folder))
    properties_expr = f"from_json(value, '{make_struct_type(properties=properties_schema).simpleString()}').properties"
    return lines_df.select(
        *aliased_columns(properties=properties_expr, feature="value")
    ).select("properties.*", "feature")


def _json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON documents into `value`: one row per line for newline-delimited files, otherwise one row per file."""
    select_exprs = ["value", "_metadata.file_path AS file"]
    lines_df = (
        spark.read.text(str(folder))
        .selectExpr(*select_exprs)
        .filter(r"value RLIKE r'\S'")
    )
    fragments_df = lines_df.filter(
        "(get_json_object(value, '$.type') IN ('Feature', 'FeatureCollection')) IS NOT TRUE"
    )
    is_multiline = col("file").isin(
        [row.file for row in fragments_df.select("file").distinct().collect()]
    )
    files_df = spark.read.text(str(folder), wholetext=True).selectExpr(*select_exprs)
    documents_df = lines_df.filter(~is_multiline).union(files_df.filter(is_multiline))
    return documents_df.select(
        ltrim("value", lit("\ufeff")).alias("value"), is_multiline.alias("spans_lines")
    )


def read_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Read country features as codes, `polygons` and `geometry_type`. A Polygon becomes a single-part multipolygon.

    Each file must contain one feature per line or a single, possibly multiline, FeatureCollection; anything else is
    an error. Coordinates are first read as strings because the two geometry types nest them to different depths.
    """
    feature_fields = dict(
        properties=COUNTRY_PROPERTIES,
        geometry=make_struct_type(type=TEXT, coordinates=TEXT),
    )
    schema = make_struct_type(
        type=TEXT,
        features=ArrayType(make_struct_type(**feature_fields)),
        **feature_fields,
    ).simpleString()
    features_expr = (
        "CASE WHEN document.type = 'FeatureCollection' THEN document.features"
        " WHEN NOT spans_lines THEN array(struct(document.properties, document.geometry))"
        " ELSE raise_error('A GeoJSON file needs a feature on every line, or one FeatureCollection') END"
    )
    coordinates_expr = (
        "CASE geometry.type WHEN 'MultiPolygon' THEN geometry.coordinates"
        " WHEN 'Polygon' THEN concat('[', geometry.coordinates, ']') END"
    )
    parts_expr = f"from_json({coordinates_expr}, 'array<array<array<array<double>>>>', map('mode', 'FAILFAST'))"
    vertex_expr = named_struct(lon="position[0]", lat="position[1]")
    polygons_expr = f"transform({parts_expr}, part -> transform(part, ring -> transform(ring, position -> {vertex_expr})))"
    return (
        _json_documents(spark, folder)
        .select(
            "spans_lines",
            pushdown_barrier(
                document=f"from_json(value, '{schema}', map('mode', 'FAILFAST'))"
            ),
        )
        .selectExpr(f"inline({features_expr})")
        .select(
            "properties.*",
            *aliased_columns(
                polygons=polygons_expr,
                geometry_type="nvl2(geometry, nvl(geometry.type, ''), NULL)",
            ),
        )
    )
