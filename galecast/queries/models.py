"""Models trained on the archive. Each report scores all rows and flags the 20 percent holdout set."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from galecast.functions.columns import derived_columns
from galecast.operators import models
from galecast.operators.ensemble_tracks import compute_position_errors
from galecast.operators.feed import deduplicate_messages, get_valid_fixes
from galecast.operators.hazard import STORM_CELL_KEY
from galecast.queries.sql_parts import FIXES_CTE, MEMBER_WINDS_CTE
from galecast.queries.tracks import load_points_and_tables
from galecast.sources.scratch import materialize
from galecast.sources.tables import read_table, read_tables


def _with_prediction(
    samples: DataFrame, id_column: str, fit: Callable[[DataFrame], str], name: str
) -> DataFrame:
    flagged_samples = models.with_holdout_flag(materialize(samples), id_column)
    return flagged_samples.withColumns(
        derived_columns(**{name: fit(flagged_samples.filter("NOT held_out"))})
    )


def wind_radius_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the radius of maximum wind from pressure and latitude, since fixes without one produce no wind."""
    samples = models.build_radius_samples(
        get_valid_fixes(deduplicate_messages(read_table(spark, data_dir, "track_feed")))
    )
    predictions = _with_prediction(
        samples, "message_id", models.fit_radius, "predicted_km"
    )
    return predictions.select(
        "message_id", "valid_time", "held_out", "rmw_km", "predicted_km"
    )


RADIUS_CASES_SQL = f"""
WITH {FIXES_CTE}
SELECT message_id, valid_time, env_pressure - central_pressure AS drop, abs(lat) AS abs_lat,
       CASE WHEN isfinite(rmw_km) AND rmw_km > 0 THEN rmw_km END AS rmw_km
FROM usable WHERE isfinite(env_pressure - central_pressure)
"""


def track_error_cone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use historical track errors to predict the cone radius that covers two thirds of true positions."""
    errors = compute_position_errors(
        *load_points_and_tables(spark, data_dir, "storm_members")
    ).drop("basetime", "sid")
    predictions = _with_prediction(errors, "track_id", models.fit_cone, "radius_km")
    return predictions.select(
        "track_id", "valid_time", "lead_hours", "error_km", "held_out", "radius_km"
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate ensemble gale probabilities against the initial winds of later runs."""
    outcomes = models.build_gale_outcomes(
        *read_tables(spark, data_dir, "wind_series", "storm_members")
    )
    predictions = _with_prediction(
        outcomes, "cell_id", models.fit_calibration, "probability"
    )
    return predictions.select(
        *STORM_CELL_KEY,
        "valid_time",
        "n_members",
        "observed",
        "held_out",
        "probability",
    )


GALE_OUTCOMES_SQL = f"""
WITH {MEMBER_WINDS_CTE},
starts AS (SELECT track_id, sid, basetime AS valid_time FROM storm_members WHERE NOT is_ensemble),
seen AS (SELECT s.sid, valid_time, cell_id FROM starts s JOIN winds USING (track_id, valid_time)),
forecasts AS (
    SELECT basetime, sid, cell_id, valid_time, count(DISTINCT ensemble_no) AS n_members
    FROM member_winds SEMI JOIN starts USING (sid, valid_time) WHERE valid_time > basetime GROUP BY ALL)
SELECT *, EXISTS (
    SELECT 1 FROM seen s WHERE s.sid = f.sid AND s.valid_time = f.valid_time AND s.cell_id = f.cell_id) AS observed
FROM forecasts f
"""
