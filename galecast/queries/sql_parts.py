"""Common table expressions shared by the DuckDB statements that define the reports."""

WINDS_CTE = """winds AS (
    SELECT * FROM wind_series
    WHERE type_id = 1 AND isfinite(value) AND value > 17.5
      AND cell_id IS NOT NULL AND track_id IS NOT NULL AND valid_time IS NOT NULL)"""

MEMBER_WINDS_CTE = f"""{WINDS_CTE},
member_winds AS (
    SELECT w.*, m.ensemble_no FROM winds w JOIN storm_members m USING (track_id)
    WHERE m.is_ensemble AND m.ensemble_no <= 50)"""

EXPOSURES_CTE = """exposures AS (
    SELECT cell_id, avg(exposure) FILTER (isfinite(exposure)) AS exposure FROM cell_exposure GROUP BY cell_id)"""

LATEST_MEMBERS_CTE = "latest AS (SELECT * FROM storm_members WHERE basetime = (SELECT max(basetime) FROM storm_members))"

POINTS_CTE = """points AS (
    SELECT * FROM track_points
    WHERE track_id IS NOT NULL AND valid_time IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90
    QUALIFY row_number() OVER (PARTITION BY track_id, valid_time ORDER BY lon, lat) = 1)"""

MEMBER_POINTS_CTE = f"""{POINTS_CTE},
member_points AS (
    SELECT p.*, basetime, sid, ensemble_no FROM points p JOIN storm_members USING (track_id)
    WHERE basetime IS NOT NULL AND is_ensemble AND ensemble_no <= 50)"""

FIXES_CTE = """messages AS (SELECT DISTINCT ON (message_id) * FROM track_feed),
listed AS (SELECT message_id, generate_subscripts(fixes, 1) - 1 AS fix_no, unnest(fixes) AS fix FROM messages),
good AS (
    SELECT message_id, fix_no, fix.* FROM listed
    WHERE fix.valid_time IS NOT NULL AND abs(fix.lon) <= 180 AND abs(fix.lat) <= 90),
usable AS (
    SELECT * EXCLUDE (fix_no) FROM good
    QUALIFY row_number() OVER (PARTITION BY message_id, valid_time ORDER BY fix_no) = 1)"""

TRACKS_CTE = f"""{FIXES_CTE},
newest AS (
    SELECT * EXCLUDE (fixes) FROM messages WHERE length(sid) <= 3
    QUALIFY message_id = max(message_id) OVER (PARTITION BY basetime, sid, is_ensemble, ensemble_no)),
tracks AS (
    SELECT * FROM newest WHERE message_id IN (SELECT message_id FROM usable GROUP BY ALL HAVING count(*) >= 2))"""

PIXELS_CTE = """pixels AS (
    SELECT DISTINCT layer, px_row, px_col, CASE WHEN isfinite(value) THEN value END AS value,
           (px_col + 0.5e0) / if(layer = 'coast', 24, 120) - 180 AS lon,
           (px_row + 0.5e0) / if(layer = 'coast', 24, 120) - 90 AS lat
    FROM raster_pixels WHERE layer IN ('coast', 'assets'))"""

PENTAGON_BASES = "(4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117)"

IS_ORPHAN = """(cell_id IS NOT NULL AND cell_id NOT IN (SELECT cell_id FROM grid_cells)
    OR track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM storm_members)
    OR type_id IS NOT NULL AND type_id NOT IN (SELECT type_id FROM series_types))"""


def wrap_lon_sql(lon: str) -> str:
    return f"(({lon}) - 360 * floor((({lon}) + 180) / 360))"


def haversine_km_sql(a: str, b: str) -> str:
    """Return SQL for the haversine distance in km between the `lon`/`lat` columns prefixed with `a` and `b`."""
    return (
        f"(2 * 6371 * asin(least(1, sqrt(sin(radians({b}lat - {a}lat) / 2) ** 2"
        f" + cos(radians({a}lat)) * cos(radians({b}lat)) * sin(radians({b}lon - {a}lon) / 2) ** 2))))"
    )


def valid_ids_cte(cte_name: str, source: str) -> str:
    """Build CTEs that filter `source` to valid `idx` strings, checked per digit, and add `cell_id` and `resolution`."""
    return f"""{cte_name}_numbers AS (
    SELECT * REPLACE (lower(trim(idx, ' ')) AS idx), try_cast('0x' || trim(idx, ' ') AS BIGINT) AS cell_id,
           (cell_id >> 52) & 15 AS resolution, (cell_id >> 45) & 127 AS base_cell,
           [(try_cast('0x' || trim(idx, ' ') AS BIGINT) >> (45 - 3 * k)) & 7 FOR k IN range(1, 16)] AS digits
    FROM {source} WHERE regexp_full_match(trim(idx, ' '), '8[0-9a-fA-F]{{14}}')),
{cte_name} AS (
    SELECT * FROM {cte_name}_numbers
    WHERE base_cell <= 121 AND [d = 7 FOR d IN digits] = [k > resolution FOR k IN range(1, 16)]
      AND NOT (base_cell IN {PENTAGON_BASES} AND coalesce([d FOR d IN digits IF d != 0][1], 0) = 1))"""


HEXAGONS_CTE = f"""{valid_ids_cte("valid_lines", "hex_cells")},
hexagons AS (
    SELECT cell_id, idx, lon, lat FROM valid_lines WHERE resolution = 6
    QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY lon, lat) = 1)"""

EDGES_CTE = """parts AS (
    SELECT country_id, generate_subscripts(polygons, 1) AS part, unnest(polygons) AS rings FROM countries),
rings AS (SELECT country_id, part, unnest(rings) AS ring FROM parts),
pairs AS (SELECT country_id, part, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings),
edges AS (SELECT country_id, part, if(a.lat < b.lat, a, b) AS s, if(a.lat < b.lat, b, a) AS n FROM pairs)"""


def containing_countries_cte(source: str) -> str:
    """Build point-in-polygon CTEs for `source`: `holds` (all containing countries) and `holder` (the lowest id)."""
    return f"""{EDGES_CTE},
holds AS (
    SELECT DISTINCT p.lon, p.lat, country_id
    FROM (SELECT DISTINCT lon, lat FROM {source} WHERE isfinite(lon) AND isfinite(lat)) p
    JOIN edges ON s.lat <= p.lat AND p.lat < n.lat
    WHERE s.lon + (p.lat - s.lat) * (n.lon - s.lon) / (n.lat - s.lat) > p.lon
    GROUP BY p.lon, p.lat, country_id, part HAVING count(*) % 2 = 1),
holder AS (SELECT lon, lat, min(country_id) AS country_id FROM holds GROUP BY ALL)"""
