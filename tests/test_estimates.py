"""Test approximate aggregates against exact results, and fitted models against holdout data."""

import numpy as np
import pytest

from galecast.operators.models import (
    ConvergenceError,
    fit_calibration,
    fit_cone,
    fit_radius,
)
from galecast.queries import footprints, models
from galecast.queries.sql_parts import WINDS_CTE
from galecast.queries.tracks import POSITION_ERRORS_SQL
from tests.compare import run_duckdb_query, assert_same_rows

MIN_HOLDOUT_SIZE = 200


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = run_duckdb_query(
        data_dir,
        f"""WITH {WINDS_CTE}
        SELECT sid, count(*) AS n_rows, count(DISTINCT cell_id) AS cells,
               count(DISTINCT (cell_id, valid_time)) AS cell_times, count(DISTINCT track_id) AS tracks
        FROM winds GROUP BY ROLLUP (sid)""",
    ).to_pylist()
    estimates = {
        row.sid: row
        for row in footprints.approx_footprint_sizes(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for expected in exact_counts:
        assert estimates[expected["sid"]].n_rows == expected["n_rows"]
        for column in ("cells", "cell_times", "tracks"):
            assert estimates[expected["sid"]][column] == pytest.approx(
                expected[column], rel=0.05, abs=3
            )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    winds_by_storm = (
        run_duckdb_query(data_dir, f"WITH {WINDS_CTE} SELECT sid, value FROM winds")
        .to_pandas()
        .groupby("sid")
        .value
    )
    estimates = footprints.approx_wind_quantiles(spark, data_dir).collect()
    assert len(estimates) == winds_by_storm.ngroups
    for row in estimates:
        values = winds_by_storm.get_group(row.sid)
        assert (row.n_rows, row.max_wind) == (len(values), values.max())
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert (values < estimate).mean() <= quantile + 0.005 and (
                values <= estimate
            ).mean() >= quantile - 0.005


def test_radius_model_is_comparable_to_linear_baseline(spark, data_dir):
    predictions = models.wind_radius_model(spark, data_dir).toArrow()
    cases = run_duckdb_query(data_dir, models.RADIUS_CASES_SQL)
    common_columns = ["message_id", "valid_time", "rmw_km"]
    assert_same_rows(predictions.select(common_columns), cases.select(common_columns))
    pdf = (
        predictions.to_pandas()
        .merge(cases.drop_columns("rmw_km").to_pandas())
        .assign(one=1.0)
    )
    assert (
        pdf.held_out == (pdf.message_id % 5 == 0)
    ).all() and pdf.predicted_km.between(1e-9, 1e9).all()
    training, holdout = (
        pdf.dropna().query(condition) for condition in ("not held_out", "held_out")
    )
    feature_columns = ["one", "drop", "abs_lat"]
    baseline = (
        holdout[feature_columns]
        @ np.linalg.lstsq(training[feature_columns], training.rmw_km)[0]
    )
    assert np.linalg.norm(
        holdout.predicted_km - holdout.rmw_km
    ) <= 1.1 * np.linalg.norm(baseline - holdout.rmw_km)


def test_cone_has_row_per_position_error_and_non_decreasing_radius(spark, data_dir):
    cone = models.track_error_cone(spark, data_dir).toArrow()
    common_columns = ["track_id", "valid_time", "lead_hours", "error_km"]
    assert_same_rows(
        cone.select(common_columns),
        run_duckdb_query(data_dir, POSITION_ERRORS_SQL).select(common_columns),
    )
    radii = (
        cone.to_pandas()
        .sort_values(["lead_hours", "radius_km"], ascending=[True, False])
        .radius_km
    )
    assert radii.is_monotonic_increasing and radii.min() >= 0


def test_cone_covers_two_thirds_of_holdout_errors(spark, sample_dir):
    pdf = models.track_error_cone(spark, sample_dir).toArrow().to_pandas()
    holdout = pdf[pdf.held_out]

    def pinball_loss(radius) -> float:
        residual = holdout.error_km - radius
        return np.maximum(2 / 3 * residual, -residual / 3).mean()

    assert (
        len(holdout) >= MIN_HOLDOUT_SIZE
        and 0.55 <= (holdout.error_km <= holdout.radius_km).mean() <= 0.78
    )
    assert pinball_loss(holdout.radius_km) < pinball_loss(
        pdf[~pdf.held_out].error_km.quantile(2 / 3)
    )


def test_calibration_scores_every_verifiable_forecast(spark, data_dir):
    calibrated = models.probability_calibration(spark, data_dir).toArrow()
    assert_same_rows(
        calibrated.drop_columns(["held_out", "probability"]),
        run_duckdb_query(data_dir, models.GALE_OUTCOMES_SQL),
    )
    assert calibrated.to_pandas().probability.between(0, 1).all()


def test_calibration_beats_base_rate_on_holdout_cells(spark, sample_dir):
    pdf = models.probability_calibration(spark, sample_dir).toArrow().to_pandas()
    holdout = pdf[pdf.held_out]
    base_rate = pdf[~pdf.held_out].observed.mean()
    assert len(holdout) >= MIN_HOLDOUT_SIZE
    assert ((holdout.probability - holdout.observed) ** 2).mean() < (
        (base_rate - holdout.observed) ** 2
    ).mean()


@pytest.mark.parametrize("fit", [fit_radius, fit_cone, fit_calibration])
def test_models_handle_empty_and_single_row_training_sets(spark, fit):
    single_row_df = spark.sql(
        "SELECT 30D drop, 9D abs_lat, 40D rmw_km, 12D lead_hours, 50D error_km, 70L n_members, true observed"
    )
    empty_prediction, single_row_prediction = single_row_df.selectExpr(
        fit(single_row_df.where("false")), fit(single_row_df)
    ).first()
    assert empty_prediction is None and 0 < single_row_prediction < 100


def test_cone_radius_keeps_growing_at_long_lead_times(spark):
    errors_df = spark.range(3, 663, 3).selectExpr(
        "double(id) AS lead_hours", "double(id) AS error_km"
    )
    lead_hours, radii = np.array(
        errors_df.selectExpr("lead_hours", fit_cone(errors_df)).collect()
    ).T
    np.testing.assert_allclose(radii, lead_hours, rtol=0.02)


def test_calibration_separates_long_lead_times_or_raises_convergence_error(
    spark, monkeypatch
):
    outcomes_df = spark.range(4000).selectExpr(
        "if(id % 2 = 0, 400, 4000) AS lead_hours",
        "25 AS n_members",
        "id % 2 = 0 AS observed",
    )
    probability_by_lead = dict(
        outcomes_df.selectExpr("lead_hours", fit_calibration(outcomes_df))
        .distinct()
        .collect()
    )
    assert probability_by_lead[400] > 0.9 > 0.1 > probability_by_lead[4000]
    monkeypatch.setattr("galecast.operators.models._NEWTON_STEPS", 1)
    with pytest.raises(ConvergenceError):
        fit_calibration(outcomes_df)
