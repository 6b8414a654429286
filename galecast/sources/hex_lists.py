"""Read and write lists of hexagon ids as CSV with a header."""

from pyspark.sql import DataFrame, SparkSession

from galecast.functions import hexid
from galecast.schemas import HEX_ID_LIST_SCHEMA, TABLE_SCHEMAS
from galecast.sources.formats import write_files


def write_hex_ids(cells_df: DataFrame, folder: str) -> None:
    """Write each row's `cell_id` as a hexadecimal string in the CSV column `idx`."""
    write_files(
        cells_df.selectExpr(f"{hexid.format_hex('cell_id')} AS idx"), folder, "csv"
    )


def read_hex_list(
    spark: SparkSession, folder: str, with_centres: bool = False
) -> DataFrame:
    """Read the unvalidated `idx` column, followed by `lon` and `lat` if `with_centres` is set.

    Quoted fields may contain line breaks, so each file is read by a single task. Non-numeric coordinates become null.
    """
    schema = TABLE_SCHEMAS["hex_cells"] if with_centres else HEX_ID_LIST_SCHEMA
    return spark.read.schema(schema).csv(
        str(folder), header=True, escape='"', multiLine=True
    )
