"""Explicit table schemas and constraints. Schemas are never inferred from files."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from galecast.domain import MEMBER_KEY
from galecast.functions.times import NOW

LONG = LongType()
INT = IntegerType()
SHORT = ShortType()
DOUBLE = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampNTZType()


def make_struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_STORM_FIELDS = dict(basetime=TIME, sid=TEXT)
_ATTRIBUTE_FIELDS = dict(
    **_STORM_FIELDS,
    storm_name=TEXT,
    ensemble_no=SHORT,
    is_ensemble=FLAG,
    basin=TEXT,
    category=TEXT
)
_POSITION_FIELDS = dict(lon=DOUBLE, lat=DOUBLE)
_FIX_FIELDS = dict(
    valid_time=TIME,
    **_POSITION_FIELDS,
    central_pressure=DOUBLE,
    env_pressure=DOUBLE,
    rmw_km=DOUBLE
)
_MESSAGE_FIELDS = dict(
    message_id=LONG,
    received_at=TIME,
    **_ATTRIBUTE_FIELDS,
    fixes=ArrayType(make_struct_type(**_FIX_FIELDS))
)
_MEMBER_FIELDS = dict(track_id=LONG, **_ATTRIBUTE_FIELDS, insert_time=TIME)
_POINT_FIELDS = dict(track_id=LONG, valid_time=TIME, **_POSITION_FIELDS)
_SERIES_FIELDS = dict(
    cell_id=LONG,
    track_id=LONG,
    type_id=LONG,
    value=DOUBLE,
    valid_time=TIME,
    **_STORM_FIELDS
)
_VECTOR_FIELDS = dict(
    track_id=LONG,
    valid_time=TIME,
    cell_ids=ArrayType(LONG),
    u=ArrayType(DOUBLE),
    v=ArrayType(DOUBLE),
)

RING = ArrayType(make_struct_type(**_POSITION_FIELDS))
MULTIPOLYGON = ArrayType(ArrayType(RING))
SERIES_SCHEMA = make_struct_type(**_SERIES_FIELDS)
FLAT_TRACKS_SCHEMA = make_struct_type(
    message_id=LONG, fix_no=INT, **_ATTRIBUTE_FIELDS, **_FIX_FIELDS
)
HEX_ID_LIST_SCHEMA = make_struct_type(idx=TEXT)

# Schemas of the tables in a plain table folder.
TABLE_SCHEMAS = {
    "track_feed": make_struct_type(**_MESSAGE_FIELDS),
    "storm_members": make_struct_type(**_MEMBER_FIELDS),
    "track_points": make_struct_type(**_POINT_FIELDS),
    "wind_series": SERIES_SCHEMA,
    "series_staging": SERIES_SCHEMA,
    "wind_vectors": make_struct_type(**_VECTOR_FIELDS),
    "series_types": make_struct_type(type_id=LONG, kind=TEXT, description=TEXT),
    "grid_cells": make_struct_type(
        cell_id=LONG, **_POSITION_FIELDS, dist_coast=DOUBLE, country_id=LONG
    ),
    "cell_exposure": make_struct_type(cell_id=LONG, exposure=DOUBLE),
    "countries": make_struct_type(
        country_id=LONG,
        iso_a3=TEXT,
        iso_n3=TEXT,
        polygons=MULTIPOLYGON,
        cover=ArrayType(TEXT),
    ),
    "raster_pixels": make_struct_type(layer=TEXT, px_row=INT, px_col=INT, value=DOUBLE),
    "hex_cells": make_struct_type(idx=TEXT, **_POSITION_FIELDS),
}

# Schemas of the tables in a store. Tables with a basetime are partitioned by run, so stored track points include
# their member's basetime.
STORED_TABLE_SCHEMAS = TABLE_SCHEMAS | {
    "track_points": make_struct_type(**_POINT_FIELDS, basetime=TIME),
    "storm_outcomes": make_struct_type(**_STORM_FIELDS, n_cells=LONG, edition=TEXT),
    "cell_moves": make_struct_type(old_cell_id=LONG, cell_id=LONG),
    "hex_shapes": make_struct_type(cell_id=LONG, **_POSITION_FIELDS, boundary=RING),
    "hexagon_exposure": make_struct_type(
        cell_id=LONG, boundary=RING, n_pixels=DOUBLE, exposure=DOUBLE
    ),
    "country_mask": make_struct_type(
        per_degree=INT, px_row=INT, first_col=INT, last_col=INT, country_id=LONG
    ),
    "series_revisions": make_struct_type(
        track_id=LONG, type_id=LONG, n_keys=LONG, **_STORM_FIELDS
    ),
    "series_archive": make_struct_type(**_SERIES_FIELDS, storm=TEXT),
    # Computed by the forecast job and not yet published.
    "pending_members": make_struct_type(**_MEMBER_FIELDS),
    "pending_points": make_struct_type(**_POINT_FIELDS, basetime=TIME),
    "pending_outcomes": make_struct_type(**_STORM_FIELDS, n_cells=LONG, edition=TEXT),
    # Quarantined input records.
    "rejected_messages": make_struct_type(**_MESSAGE_FIELDS, reason=TEXT),
    "rejected_vectors": make_struct_type(
        **_VECTOR_FIELDS, **_STORM_FIELDS, reason=TEXT
    ),
    "rejected_lines": make_struct_type(dump=TEXT, line=TEXT, reason=TEXT),
    "rejected_points": make_struct_type(**_POINT_FIELDS, basetime=TIME, reason=TEXT),
    "rejected_series": make_struct_type(**_SERIES_FIELDS, reason=TEXT),
    "rejected_exposure": make_struct_type(cell_id=LONG, exposure=DOUBLE, reason=TEXT),
    "rejected_hex_ids": make_struct_type(idx=TEXT, **_POSITION_FIELDS, reason=TEXT),
    "staging_orphans": make_struct_type(**_SERIES_FIELDS, unknown_key=TEXT),
    # Snapshots for map tools.
    "latest_members": make_struct_type(**_MEMBER_FIELDS, latest=TIME),
    "latest_intensity": make_struct_type(
        track_id=LONG,
        **_ATTRIBUTE_FIELDS,
        **_POSITION_FIELDS,
        iso_a3=TEXT,
        valid_time=TIME,
        intensity=DOUBLE,
        exposure=DOUBLE
    ),
    # Maintained by streaming queries.
    "waiting_messages": make_struct_type(**_MESSAGE_FIELDS),
    "forecast_editions": make_struct_type(
        **_STORM_FIELDS, edition_no=INT, released_at=TIME, reason=TEXT, n_messages=LONG
    ),
    "latest_run": make_struct_type(**_MEMBER_FIELDS),
    "run_progress": make_struct_type(
        **_STORM_FIELDS,
        n_messages=LONG,
        n_late=LONG,
        n_members=LONG,
        last_received=TIME,
        complete_at=TIME
    ),
    "run_progress_messages": make_struct_type(
        **_STORM_FIELDS, message_id=LONG, member=SHORT, received_at=TIME
    ),
    "country_peaks": make_struct_type(
        **_STORM_FIELDS,
        country_id=LONG,
        window_start=TIME,
        peak_wind=DOUBLE,
        n_cells=LONG
    ),
    "country_peak_cells": make_struct_type(
        **_STORM_FIELDS,
        country_id=LONG,
        window_start=TIME,
        word=LONG,
        cells=LONG,
        value=DOUBLE
    ),
    "gale_alerts": make_struct_type(**_STORM_FIELDS, cell_id=LONG),
    "gale_alert_members": make_struct_type(
        **_STORM_FIELDS, cell_id=LONG, word=INT, members=LONG
    ),
}

# The store records the track id range of each partition folder in these tables.
TRACK_INDEXED_TABLES = (
    "storm_members",
    "track_points",
    "wind_series",
    "pending_members",
    "pending_points",
    "series_staging",
)

COLUMN_DEFAULTS = {"insert_time": NOW}

_SERIES_KEYS = ["cell_id", "track_id", "type_id"]

# The parent table of each foreign key, and the foreign keys of each child table.
PARENT_TABLES = {
    "cell_id": "grid_cells",
    "track_id": "storm_members",
    "type_id": "series_types",
    "country_id": "countries",
}
FOREIGN_KEYS = {
    "wind_series": _SERIES_KEYS,
    "series_staging": _SERIES_KEYS,
    "track_points": ["track_id"],
    "cell_exposure": ["cell_id"],
    "grid_cells": ["country_id"],
}

NATURAL_KEYS = {
    "wind_series": [*_SERIES_KEYS, "valid_time"],
    "series_staging": [*_SERIES_KEYS, "valid_time"],
    "track_points": ["track_id", "valid_time"],
    "storm_members": MEMBER_KEY,
    "cell_exposure": ["cell_id"],
    "series_types": ["kind", "description"],
}
