"""Helpers for building small test tables."""

from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from galecast.schemas import TABLE_SCHEMAS

RUN = datetime(2023, 3, 12)


def at(hours: float) -> datetime:
    return RUN + timedelta(hours=hours)


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or from tuples in schema order. Omitted columns are null."""
    columns = TABLE_SCHEMAS[table_name].names
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def make_fix(
    hours: float | None, lon, lat, central=960.0, env=1010.0, rmw=40.0
) -> dict:
    valid_time = None if hours is None else at(hours)
    return dict(
        valid_time=valid_time,
        lon=lon,
        lat=lat,
        central_pressure=central,
        env_pressure=env,
        rmw_km=rmw,
    )


def make_message(
    message_id: int, fixes, sid="01L", number=1, run=RUN, **others
) -> dict:
    key = dict(basetime=run, sid=sid, ensemble_no=number, is_ensemble=number != 0)
    return (
        dict(
            message_id=message_id,
            received_at=run + timedelta(hours=7),
            **key,
            fixes=fixes
        )
        | others
    )


def member(track_id: int, number=1, sid="01L", run=RUN, **others) -> dict:
    key = dict(basetime=run, sid=sid, ensemble_no=number, is_ensemble=number != 0)
    return dict(track_id=track_id, storm_name="ana", **key) | others


def make_wind_row(
    cell_id, track_id, value=20.0, hours=0, run=RUN, sid="01L", type_id=1
) -> dict:
    valid_time = None if hours is None else at(hours)
    return dict(
        cell_id=cell_id,
        track_id=track_id,
        type_id=type_id,
        value=value,
        valid_time=valid_time,
        basetime=run,
        sid=sid,
    )


def make_ring(*vertices) -> list[dict]:
    return [
        dict(lon=float(lon), lat=float(lat)) for lon, lat in (*vertices, vertices[0])
    ]


def make_box(west, south, east, north) -> list[dict]:
    return make_ring((west, south), (east, south), (east, north), (west, north))


def make_hex_id(base_cell: int, *digits: int) -> int:
    padded = "".join(map(str, digits)).ljust(15, "7")
    return 8 << 56 | len(digits) << 52 | base_cell << 45 | int(padded, 8)
