"""Track feed reports: validation, and the individual steps that turn tracks into wind fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from galecast.domain import STORM_KEY
from galecast.functions import hexid
from galecast.functions.columns import aliased_columns
from galecast.operators.corridor import cells_in_corridor, corridor_shapes
from galecast.operators.feed import (
    get_current_tracks,
    deduplicate_messages,
    find_rule_violations,
    list_storms,
    get_valid_fixes,
    filter_min_two_fixes,
)
from galecast.operators.hex_hierarchy import get_delivered_cells
from galecast.operators.outlines import find_cells_in_polygons
from galecast.operators.tracks import (
    build_buffer_vertices,
    resample_fixes,
    get_segments,
)
from galecast.operators.wind import winds_at_cells
from galecast.queries.sql_parts import (
    FIXES_CTE,
    HEXAGONS_CTE,
    TRACKS_CTE,
    haversine_km_sql,
    wrap_lon_sql,
)
from galecast.sources.tables import read_table, read_tables

DEFAULT_SID = "07W"


def feed_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the storms that the forecast job will process for each run in the feed."""
    return list_storms(read_table(spark, data_dir, "track_feed"))


FEED_STORMS_SQL = f"""
WITH {FIXES_CTE}
SELECT basetime, sid, (row_number() OVER (PARTITION BY basetime ORDER BY sid))::INT AS storm_no,
       first(storm_name ORDER BY message_id DESC) AS storm_name, count(*) AS n_messages,
       count(DISTINCT (storm_name, ensemble_no, is_ensemble, basin, category)) AS n_members,
       sum(len(fixes))::BIGINT AS n_fixes
FROM messages WHERE sid IS NOT NULL AND len(fixes) > 1 GROUP BY basetime, sid
"""


def feed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each store validation rule that a feed message violates."""
    return find_rule_violations(read_table(spark, data_dir, "track_feed"))


FEED_VIOLATIONS_SQL = f"""
WITH {FIXES_CTE},
counts AS (
    SELECT message_id, count(valid_time) AS n_good, count(DISTINCT valid_time) AS n_times
    FROM messages LEFT JOIN good USING (message_id) GROUP BY ALL),
facts AS (
    SELECT *, max(message_id) OVER (PARTITION BY basetime, sid, is_ensemble, ensemble_no) AS newest
    FROM messages JOIN counts USING (message_id))
SELECT message_id, 'sid_null' AS rule, basetime, sid FROM facts WHERE sid IS NULL
UNION ALL SELECT message_id, 'sid_too_long', basetime, sid FROM facts WHERE length(sid) > 3
UNION ALL SELECT message_id, 'bad_fix', basetime, sid FROM facts WHERE n_good < len(fixes)
UNION ALL SELECT message_id, 'repeated_time', basetime, sid FROM facts WHERE n_times < n_good
UNION ALL SELECT message_id, 'too_few_fixes', basetime, sid FROM facts WHERE n_times < 2
UNION ALL SELECT message_id, 'superseded', basetime, sid FROM facts WHERE message_id < newest
"""


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate every message with at least two valid fixes to regular 3-hour steps."""
    return resample_fixes(
        get_valid_fixes(deduplicate_messages(read_table(spark, data_dir, "track_feed")))
    )


_BLENDS = ", ".join(
    f"CASE WHEN isfinite(a.{name}) AND isfinite(b.{name}) THEN a.{name} + share * (b.{name} - a.{name}) END AS {name}"
    for name in ("lat", "central_pressure", "env_pressure", "rmw_km")
)
RESAMPLED = f"""times AS (
    SELECT message_id, unnest(generate_series(min(valid_time), max(valid_time), INTERVAL 3 HOUR)) AS valid_time
    FROM usable GROUP BY message_id HAVING count(*) >= 2),
bracketed AS (
    SELECT t.*, a, b,
           coalesce(epoch(t.valid_time - a.valid_time) / nullif(epoch(b.valid_time - a.valid_time), 0), 0) AS share
    FROM times t
    ASOF JOIN usable a ON t.message_id = a.message_id AND t.valid_time >= a.valid_time
    ASOF JOIN usable b ON t.message_id = b.message_id AND t.valid_time <= b.valid_time),
resampled AS (
    SELECT message_id, valid_time, {wrap_lon_sql("a.lon + share * " + wrap_lon_sql("b.lon - a.lon"))} AS lon, {_BLENDS}
    FROM bracketed)"""

RESAMPLE_TRACKS_SQL = f"WITH {FIXES_CTE}, {RESAMPLED} SELECT * FROM resampled"


def track_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of the 6-degree buffer around each track segment, with two edges per quarter circle."""
    messages = filter_min_two_fixes(
        deduplicate_messages(read_table(spark, data_dir, "track_feed"))
    )
    return build_buffer_vertices(get_segments(get_valid_fixes(messages)))


def _segments_sql(fixes: str) -> str:
    return f"""segments AS (
    SELECT message_id, valid_time, lon AS x, lat AS y,
           {wrap_lon_sql("lead(lon) OVER along - lon")} AS dx, lead(lat) OVER along - lat AS dy
    FROM {fixes} WINDOW along AS (PARTITION BY message_id ORDER BY valid_time) QUALIFY dy IS NOT NULL)"""


TRACK_BUFFERS_SQL = f"""
WITH {FIXES_CTE}, {_segments_sql("usable")},
vertices AS (
    SELECT *, unnest(range(11))::INT AS vertex_no, unnest([1, 1, 1, 1, 1, 0, 0, 0, 0, 0, 1]) AS at_end,
           atan2(dy, dx) + radians(unnest([-90, -45, 0, 45, 90, 90, 135, 180, 225, 270, -90])) AS angle
    FROM segments)
SELECT message_id, valid_time AS start_time, vertex_no,
       x + at_end * dx + 6 * cos(angle) AS lon, y + at_end * dy + 6 * sin(angle) AS lat
FROM vertices
"""


def corridor_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cells within 6 degrees of any member's track, per storm."""
    feed, cells = read_tables(spark, data_dir, "track_feed", "grid_cells")
    return cells_in_corridor(
        get_valid_fixes(get_current_tracks(feed), STORM_KEY), cells.drop("country_id")
    )


def corridor_sql(fixes: str, messages: str, cells: str) -> str:
    """Build the `corridor` CTE: the `cells` near the tracks through `fixes`, for each storm in `messages`.

    Uses a brute-force check of every segment-cell pair.
    """
    return f"""{_segments_sql(fixes)},
pieces AS (
    SELECT * FROM segments
    UNION ALL
    SELECT message_id, valid_time, lon, lat, 0, 0 FROM usable
    QUALIFY valid_time = min(valid_time) OVER (PARTITION BY message_id)
        AND count(*) OVER (PARTITION BY message_id) > 1),
offsets AS (
    SELECT basetime, sid, cell_id, dx, dy, {wrap_lon_sql("c.lon - x - dx / 2")} + dx / 2 AS px, c.lat - y AS py,
           if(dx = 0 AND dy = 0, 0, greatest(0, least(1, (px * dx + py * dy) / (dx * dx + dy * dy)))) AS along
    FROM pieces JOIN {messages} USING (message_id)
    JOIN {cells} c ON c.lat BETWEEN least(y, y + dy) - 6.1 AND greatest(y, y + dy) + 6.1),
corridor AS (
    SELECT DISTINCT basetime, sid, cell_id FROM offsets
    WHERE abs(px) <= abs(dx) + 6.1 AND sqrt((px - along * dx) ** 2 + (py - along * dy) ** 2) <= 6 + 1e-10)"""


CORRIDOR_CELLS_SQL = f"""
WITH {TRACKS_CTE}, {corridor_sql("usable", "tracks", "grid_cells")}
SELECT basetime, sid, cell_id, lon, lat, dist_coast FROM corridor JOIN grid_cells USING (cell_id)
"""


def storm_hex_corridor(
    spark: SparkSession, data_dir: str, sid: str = DEFAULT_SID
) -> DataFrame:
    """Return the fine-grid hexagons in the corridor of storm `sid`, per run."""
    feed, hex_cells = read_tables(spark, data_dir, "track_feed", "hex_cells")
    fixes = get_valid_fixes(
        filter_min_two_fixes(deduplicate_messages(feed.filter(col("sid") == sid))),
        ["basetime"],
    )
    corridor = cells_in_corridor(fixes, get_delivered_cells(hex_cells), ["basetime"])
    return corridor.selectExpr(
        "basetime", f"{hexid.format_hex('cell_id')} AS idx", "lon", "lat"
    )


STORM_HEX_CORRIDOR_SQL = f"""
WITH {FIXES_CTE}, {HEXAGONS_CTE}, {corridor_sql("usable", "messages", "hexagons")}
SELECT basetime, idx, lon, lat FROM corridor JOIN hexagons USING (cell_id) WHERE sid = '{DEFAULT_SID}'
"""


def corridor_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve the buffers of all members into one corridor geometry per storm."""
    tracks = get_current_tracks(read_table(spark, data_dir, "track_feed"))
    track_counts = tracks.groupBy(*STORM_KEY).agg(*aliased_columns(n_tracks="count(*)"))
    return track_counts.join(
        corridor_shapes(get_valid_fixes(tracks, STORM_KEY)).hint("merge"), STORM_KEY
    )


def corridor_polyfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cells inside each storm's corridor polygon, so the outline and cells match exactly on a map."""
    feed, cells = read_tables(spark, data_dir, "track_feed", "grid_cells")
    return find_cells_in_polygons(
        corridor_shapes(get_valid_fixes(get_current_tracks(feed), STORM_KEY)),
        cells,
        STORM_KEY,
    )


def wind_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cyclone wind for each message, fix and nearby cell, keeping only values above gale force."""
    feed, cells = read_tables(spark, data_dir, "track_feed", "grid_cells")
    return winds_at_cells(get_valid_fixes(deduplicate_messages(feed)), cells)


def gale_sql(fixes: str) -> str:
    """Build the `gales` CTE: winds above gale force at the grid cells within 300 km of each fix in `fixes`."""
    return f"""moves AS (
    SELECT f.*, f.env_pressure - f.central_pressure AS dp, epoch(f.valid_time - p.valid_time) AS seconds,
           {wrap_lon_sql("f.lon - p.lon")} * cos(radians(f.lat)) AS mx, f.lat - p.lat AS my,
           sqrt(mx * mx + my * my) AS moved,
           if(moved > 0, 1000 * {haversine_km_sql("p.", "f.")} / seconds, 0) AS speed,
           (f.central_pressure - p.central_pressure) * 3600 / seconds AS trend
    FROM {fixes} f ASOF LEFT JOIN {fixes} p ON f.message_id = p.message_id AND f.valid_time > p.valid_time),
eyes AS MATERIALIZED (
    SELECT *, if(moved > 0, speed * mx / moved, 0) AS mu, if(moved > 0, speed * my / moved, 0) AS mv,
           greatest(1, least(2.5, -4.4e-5 * dp * dp + 0.01 * dp + 0.03 * if(isfinite(trend), trend, 0)
                                  - 0.014 * abs(lat) + 0.15 * pow(speed, 0.6 * (1 - dp / 215)) + 1)) AS b
    FROM moves WHERE isfinite(dp) AND dp > 0 AND isfinite(rmw_km) AND rmw_km > 0),
around AS MATERIALIZED (
    SELECT e.*, cell_id, {haversine_km_sql("e.", "c.")} AS r,
           {wrap_lon_sql("c.lon - e.lon")} * cos(radians(e.lat)) AS east, c.lat - e.lat AS north
    FROM eyes e JOIN grid_cells c ON c.lat BETWEEN e.lat - 2.7 AND e.lat + 2.7 WHERE r > 0 AND r <= 300),
vectors AS (
    SELECT message_id, valid_time, cell_id, pow(rmw_km / r, b) AS s, 0.0729 * r * sin(radians(abs(lat))) AS c,
           (sqrt(100 * dp * (b / 1.15) * s * exp(-s) + c * c) - c) * if(lat < 0, -1, 1) AS turning,
           least(1, rmw_km / r) * mu - turning * north / sqrt(east * east + north * north) AS u,
           least(1, rmw_km / r) * mv + turning * east / sqrt(east * east + north * north) AS v,
           sqrt(u * u + v * v) AS value
    FROM around),
gales AS (SELECT message_id, valid_time, cell_id, u, v, value FROM vectors WHERE isfinite(value) AND value > 17.5)"""


WIND_FIELD_SQL = f"WITH {FIXES_CTE}, {gale_sql('usable')} SELECT * FROM gales"
