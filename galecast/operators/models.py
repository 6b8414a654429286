"""Small statistical models trained on the archive.

Spark aggregates the training data into sufficient statistics of bounded size, and only those are collected. Each fit
returns its model as a SQL expression that Spark can apply to any number of rows. With no training data it is null.
"""

import numpy as np
from pyspark.sql import DataFrame

from galecast.domain import ENSEMBLE_SIZE, STEP_HOURS
from galecast.functions.columns import (
    derived_columns,
    double_literal,
    exceeds,
    is_finite,
    aliased_columns,
)
from galecast.functions.times import hours_between
from galecast.operators.ensemble import (
    count_members,
    filter_gale_winds,
    get_member_winds,
)
from galecast.operators.hazard import STORM_CELL_KEY

NULL_PREDICTION = "double(NULL)"

# Lead times are binned by time step, so the forecast horizon bounds the number of bins.
_LEAD_STEP = f"ceil(lead_hours / {STEP_HOURS})"
# Errors use log-scale bins one percent wide, so fewer than a thousand cover any distance on the globe.
_BINS_PER_LOG_KM = 100
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 200
_LOG_ODDS_TOLERANCE = 1e-7


class ConvergenceError(ArithmeticError):
    """Raised when a fit reaches its iteration limit without converging."""


def with_holdout_flag(df: DataFrame, id_column: str, modulus: int = 5) -> DataFrame:
    """Add a `held_out` flag for rows that are reserved for evaluation and must be excluded from training."""
    return df.withColumns(derived_columns(held_out=f"{id_column} % {modulus} = 0"))


def build_radius_samples(fixes: DataFrame) -> DataFrame:
    """Return the fixes with a finite pressure `drop`. `rmw_km` is null where the radius is missing or invalid."""
    return fixes.selectExpr(
        "message_id",
        "valid_time",
        "env_pressure - central_pressure AS drop",
        "abs(lat) AS abs_lat",
        f"if({exceeds('rmw_km', 0)}, rmw_km, NULL) AS rmw_km",
    ).filter(is_finite("drop"))


def fit_radius(cases: DataFrame) -> str:
    """Fit the radius of maximum wind by linear regression on `drop` and `abs_lat`, clamped to the observed range."""
    features, target = ["drop", "abs_lat"], "rmw_km"
    covariances = (
        f"covar_pop({x}, {y})" for x in features for y in [*features, target]
    )
    stats = (
        cases.filter(f"{target} IS NOT NULL")
        .agg(
            *aliased_columns(
                means=f"array({', '.join(f'avg({column})' for column in [*features, target])})",
                covariances=f"array({', '.join(covariances)})",
                least=f"min({target})",
                greatest=f"max({target})",
            )
        )
        .first()
    )
    if stats.least is None:
        return NULL_PREDICTION
    normal_equations = np.reshape(stats.covariances, (len(features), -1))
    slopes = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-12
    )[0]
    terms = (
        f"{double_literal(slope)} * ({name} - {double_literal(mean)})"
        for slope, name, mean in zip(slopes, features, stats.means)
    )
    prediction_expr = " + ".join([double_literal(stats.means[-1]), *terms])
    return f"greatest({double_literal(stats.least)}, least({double_literal(stats.greatest)}, {prediction_expr}))"


def fit_cone(errors: DataFrame, coverage: float = 2 / 3) -> str:
    """Fit the `coverage` quantile of `error_km` as a non-decreasing function of `lead_hours`.

    This is isotonic quantile regression: where a quantile would fall with lead time, adjacent histograms are pooled.
    """
    error_bin = f"int(rint({_BINS_PER_LOG_KM} * log1p(error_km)))"
    counts = np.array(
        errors.groupBy(*aliased_columns(step=_LEAD_STEP, error_class=error_bin))
        .count()
        .collect()
    )
    if not len(counts):
        return NULL_PREDICTION
    steps, step_indices = np.unique(counts[:, 0], return_inverse=True)
    histograms = np.zeros((len(steps), counts[:, 1].max() + 1))
    histograms[step_indices, counts[:, 1]] = counts[:, 2]

    def quantile_km(pool: list[int]) -> float:
        cumulative = histograms[pool].sum(axis=0).cumsum()
        return np.expm1(
            np.searchsorted(cumulative, coverage * cumulative[-1]) / _BINS_PER_LOG_KM
        )

    pools: list[list[int]] = []
    for step_index in range(len(steps)):
        pools.append([step_index])
        while len(pools) > 1 and quantile_km(pools[-2]) >= quantile_km(pools[-1]):
            pools[-2:] = [pools[-2] + pools[-1]]
    when_clauses = " ".join(
        f"WHEN {_LEAD_STEP} <= {steps[pool[-1]]} THEN {double_literal(quantile_km(pool))}"
        for pool in pools
    )
    return f"CASE {when_clauses} ELSE {double_literal(quantile_km(pools[-1]))} END"


def build_gale_outcomes(
    series: DataFrame, members: DataFrame, size: int = ENSEMBLE_SIZE
) -> DataFrame:
    """Return the per-cell gale forecasts valid at the start of a later run, and whether that run `observed` a gale."""
    storm_time_key = ["sid", "valid_time"]
    run_starts = members.filter("NOT is_ensemble").selectExpr(
        "track_id", "sid", "basetime AS valid_time"
    )
    verifiable_winds = (
        get_member_winds(series, members, size)
        .filter("valid_time > basetime")
        .join(run_starts, storm_time_key, "left_semi")
    )
    observed_gales = (
        filter_gale_winds(series)
        .drop("sid")
        .join(run_starts, ["track_id", "valid_time"])
    )
    return (
        count_members(verifiable_winds, [*STORM_CELL_KEY, "valid_time"])
        .join(
            observed_gales.selectExpr(
                *storm_time_key, "cell_id", "true AS seen"
            ).distinct(),
            [*storm_time_key, "cell_id"],
            "left",
        )
        .selectExpr(
            *STORM_CELL_KEY,
            "valid_time",
            f"{hours_between('basetime', 'valid_time')} AS lead_hours",
            "n_members",
            "seen IS NOT NULL AS observed",
        )
    )


def _fit_logistic_regression(
    design: np.ndarray, successes: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression to binomial counts using damped Newton steps."""
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (successes - trials * probs) - _RIDGE_PENALTY * weights
        neg_hessian = (
            design.T * trials * probs * (1 - probs)
        ) @ design + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(neg_hessian, gradient)
        max_change = np.abs(design @ step).max()
        weights += step / max(1.0, max_change)
        if max_change < _LOG_ODDS_TOLERANCE:
            return weights
    raise ConvergenceError(f"The calibration still changed after {_NEWTON_STEPS} steps")


def fit_calibration(outcomes: DataFrame, size: int = ENSEMBLE_SIZE) -> str:
    """Fit the probability of `observed` by logistic regression on ensemble log-odds, lead time and their interaction."""
    log_odds = f"ln((n_members + 1) / (greatest({size} - n_members, 0) + 1))"
    log_lead_days = f"ln({_LEAD_STEP} * {STEP_HOURS} / 24)"
    features = ["1D", log_odds, log_lead_days, f"{log_odds} * {log_lead_days}"]
    outcome_counts = sorted(
        outcomes.groupBy(*aliased_columns(features=f"array({', '.join(features)})"))
        .agg(*aliased_columns(hits="count_if(observed)", trials="count(*)"))
        .collect()
    )
    if not outcome_counts:
        return NULL_PREDICTION
    weights = _fit_logistic_regression(*map(np.array, zip(*outcome_counts)))
    logit_expr = " + ".join(
        f"{double_literal(weight)} * {feature}"
        for weight, feature in zip(weights, features)
    )
    return f"(1 / (1 + exp(-({logit_expr}))))"
