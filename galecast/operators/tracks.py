"""Per-track operations: cleaning, resampling, segments, buffers, lines, motion and landfalls.

Rows are deduplicated by track and time before any window or list aggregation, so the forecast horizon bounds each
group's size regardless of duplicates in the input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from galecast.domain import CORRIDOR_DEGREES, INTENSITY_FIELDS, STEP_HOURS
from galecast.functions.columns import (
    derived_columns,
    double_literal,
    finite_or_null,
    aliased_columns,
    all_not_null,
    named_struct,
)
from galecast.functions.geometry import distance_km, is_valid_position, wrap_longitude
from galecast.functions.times import add_hours, seconds_between
from galecast.kernels.thinning import thin_tracks
from galecast.operators.joins import repartition_by_key
from galecast.operators.polygons import with_country

IS_VALID_POINT = f"{all_not_null('track_id', 'valid_time')} AND {is_valid_position()}"

MESSAGE_WINDOW = "OVER (PARTITION BY message_id ORDER BY valid_time)"
TRACK_WINDOW = "OVER (PARTITION BY track_id ORDER BY valid_time)"


def resample_fixes(fixes: DataFrame, step_hours: int = STEP_HOURS) -> DataFrame:
    """Linearly interpolate valid fixes to regular time steps, starting at each message's first fix.

    Longitude follows the shorter arc. A pressure or radius is null if a fix it depends on has no finite value.
    Messages with a single fix produce no rows, and other columns pass through unchanged.
    """
    fields = ["lon", "lat", *INTENSITY_FIELDS]
    step = f"({seconds_between('start', 'valid_time')} / {3600 * step_hours})"
    next_step = f"({seconds_between('start', 'next_valid_time')} / {3600 * step_hours})"
    intervals = (
        fixes.withColumns(
            derived_columns(
                **{field: finite_or_null(field) for field in INTENSITY_FIELDS}
            )
        )
        .withColumns(
            derived_columns(
                start=f"first(valid_time) {MESSAGE_WINDOW}",
                is_final=f"lead(valid_time, 2) {MESSAGE_WINDOW} IS NULL",
                **{
                    f"next_{field}": f"lead({field}) {MESSAGE_WINDOW}"
                    for field in ["valid_time", *fields]
                },
            )
        )
        .withColumns(derived_columns(from_step=step, to_step=next_step))
        .withColumns(
            derived_columns(last_step="if(is_final, floor(to_step), ceil(to_step) - 1)")
        )
        .filter("ceil(from_step) <= last_step")
    )

    def interpolate(field: str, delta: str) -> str:
        return f"(CASE share WHEN 0 THEN {field} WHEN 1 THEN next_{field} ELSE {field} + share * {delta} END)"

    exprs = {field: interpolate(field, f"(next_{field} - {field})") for field in fields}
    exprs["lon"] = wrap_longitude(
        interpolate("lon", wrap_longitude("(next_lon - lon)"))
    )
    exprs["valid_time"] = add_hours("start", f"step * {step_hours}")
    return (
        intervals.withColumns(
            derived_columns(step="explode(sequence(ceil(from_step), last_step))")
        )
        .withColumns(
            derived_columns(share="(step - from_step) / (to_step - from_step)")
        )
        .selectExpr(
            *(f"{exprs.get(column, column)} AS {column}" for column in fixes.columns)
        )
    )


def with_segment(fixes: DataFrame) -> DataFrame:
    """Add the shortest planar offset (`dx`, `dy`) to the next fix: null for the last fix, zero for a single-fix message."""
    next_coords = {
        f"next_{axis}": f"lead({axis}) {MESSAGE_WINDOW}" for axis in ("lon", "lat")
    }
    offsets = aliased_columns(
        dx=f"coalesce({wrap_longitude('(next_lon - lon)')}, alone)",
        dy="coalesce(next_lat - lat, alone)",
    )
    default_offset = f"if(row_number() {MESSAGE_WINDOW} = 1, 0D, NULL)"
    return fixes.select(
        "*", *aliased_columns(**next_coords, alone=default_offset)
    ).select(*fixes.columns, *offsets)


def get_segments(fixes: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return the starting fix and offset of each segment from `with_segment`."""
    segments = with_segment(fixes).filter("dx IS NOT NULL")
    return segments.select(
        "message_id", *extra_columns, "valid_time", "lon", "lat", "dx", "dy"
    )


def build_buffer_vertices(
    segments: DataFrame,
    radius_degrees: float = CORRIDOR_DEGREES,
    quadrant_segments: int = 2,
) -> DataFrame:
    """Build a closed, anticlockwise buffer ring for each segment: a semicircle around its end, then around its start."""
    vertices_per_cap = 2 * quadrant_segments + 1
    return (
        segments.withColumns(derived_columns(heading="atan2(dy, dx)"))
        .withColumns(
            derived_columns(vertex_no=f"explode(sequence(0, {2 * vertices_per_cap}))")
        )
        .withColumns(
            derived_columns(
                at_start=f"vertex_no DIV {vertices_per_cap} = 1",
                angle=f"heading + pi() * (if(at_start, 0.5D, -0.5D) + vertex_no % {vertices_per_cap} / {2 * quadrant_segments})",
            )
        )
        .selectExpr(
            "message_id",
            "valid_time AS start_time",
            "vertex_no",
            f"if(at_start, lon, lon + dx) + {double_literal(radius_degrees)} * cos(angle) AS lon",
            f"if(at_start, lat, lat + dy) + {double_literal(radius_degrees)} * sin(angle) AS lat",
        )
    )


def clean_points(track_points: DataFrame) -> DataFrame:
    """Drop invalid points and deduplicate by track and time, keeping the minimum (`lon`, `lat`) on conflict."""
    deduplicated = (
        track_points.filter(IS_VALID_POINT)
        .groupBy("track_id", "valid_time")
        .agg(*aliased_columns(at="min(struct(lon, lat))"))
    )
    return deduplicated.selectExpr("track_id", "valid_time", "at.*")


def with_unwrapped_lon(points: DataFrame) -> DataFrame:
    """Add `unwrapped_lon`, which continues past 180 degrees where the track crosses the antimeridian."""
    wrap_direction = f"-rint((lon - coalesce(lag(lon) {TRACK_WINDOW}, lon)) / 360)"
    with_wraps = points.withColumns(derived_columns(_turn=wrap_direction))
    return with_wraps.withColumns(
        derived_columns(unwrapped_lon=f"lon + 360 * sum(_turn) {TRACK_WINDOW}")
    ).drop("_turn")


def build_track_lines(points: DataFrame) -> DataFrame:
    """Build a continuous, time-ordered `line` for each track with at least two points."""
    vertices = f"sort_array(collect_list({named_struct(valid_time='valid_time', lon='unwrapped_lon', lat='lat')}))"
    return (
        with_unwrapped_lon(points)
        .groupBy("track_id")
        .agg(
            *aliased_columns(
                n_points="count(*)",
                start_time="min(valid_time)",
                end_time="max(valid_time)",
                line=vertices,
            )
        )
        .filter("n_points >= 2")
    )


def compute_motion(points: DataFrame) -> DataFrame:
    """Compute the distance and speed from the previous point, and the cumulative distance along each track."""
    lag_exprs = {
        f"last_{field}": f"lag({field}) {TRACK_WINDOW}"
        for field in ("valid_time", "lon", "lat")
    }
    step_km = (
        f"if(last_lon IS NULL, 0D, {distance_km('last_lon', 'last_lat', 'lon', 'lat')})"
    )
    return (
        points.withColumns(derived_columns(**lag_exprs))
        .withColumns(derived_columns(step_km=step_km))
        .selectExpr(
            "track_id",
            "valid_time",
            "step_km",
            f"coalesce(1000 * step_km / {seconds_between('last_valid_time', 'valid_time')}, 0D) AS speed_ms",
            f"sum(step_km) {TRACK_WINDOW} AS total_km",
        )
    )


def find_landfalls(points: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the points on land that follow a point on water, numbered along each track."""
    return (
        with_country(points, countries)
        .withColumns(
            derived_columns(was_on_water=f"lag(country_id IS NULL) {TRACK_WINDOW}")
        )
        .filter("was_on_water AND country_id IS NOT NULL")
        .selectExpr(
            "track_id",
            f"row_number() {TRACK_WINDOW} AS landfall_no",
            "valid_time",
            "lon",
            "lat",
            "country_id",
        )
    )


def simplify_lines(points: DataFrame, tolerance_degrees: float = 0.1) -> DataFrame:
    """Simplify each track to the fewest points whose line passes within the tolerance of every dropped point."""
    sorted_points = repartition_by_key(
        points, "track_id", growth=10
    ).sortWithinPartitions("track_id", "valid_time")
    return sorted_points.mapInArrow(
        lambda batches: thin_tracks(batches, tolerance_degrees), points.schema
    )
