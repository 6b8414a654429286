"""Track scenarios: k-means clustering of each storm's ensemble members, run for all storms at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from galecast.domain import STORM_KEY
from galecast.functions.columns import (
    derived_columns,
    pushdown_barrier,
    aliased_columns,
    all_not_null,
    named_struct,
)
from galecast.functions.geometry import unit_vector
from galecast.functions.times import add_hours
from galecast.kernels.kmeans import compute_initial_centres, build_coreset
from galecast.operators.joins import repartition_by_key
from galecast.operators.models import ConvergenceError
from galecast.operators.tracks import IS_VALID_POINT
from galecast.sources.scratch import materialize, materialize_counted

# Each coreset level reduces the row count by roughly this factor.
_REDUCTION_FACTOR = 16
# A storm has converged when fewer than one in this many tracks would change cluster.
_CONVERGENCE_DIVISOR = 200


def build_track_features(
    track_points: DataFrame,
    members: DataFrame,
    lead_hours: Sequence[int] = (12, 24, 36),
) -> DataFrame:
    """Build a feature array of unit-vector components for each ensemble track with a position at every lead time."""
    times = {f"at_{hours}": add_hours("basetime", hours) for hours in lead_hours}
    positions = {
        name: f"min(struct(lon, lat)) FILTER (WHERE valid_time = {time})"
        for name, time in times.items()
    }
    components = [
        expr
        for name in times
        for expr in unit_vector(lon=f"{name}.lon", lat=f"{name}.lat").values()
    ]
    return (
        track_points.filter(IS_VALID_POINT)
        .select("track_id", "valid_time", "lon", "lat")
        .join(members.filter("is_ensemble").select("track_id", *STORM_KEY), "track_id")
        .filter(f"valid_time IN ({', '.join(times.values())})")
        .groupBy("track_id", *STORM_KEY)
        .agg(*aliased_columns(**positions))
        .filter(all_not_null(*times))
        .selectExpr(
            "track_id", *STORM_KEY, f"array({', '.join(components)}) AS features"
        )
    )


def _nearest_centroid_expr(centroids: str) -> str:
    squared_distance = "aggregate(zip_with(features, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, part) -> total + part)"
    distances = f"transform({centroids}, (centre, number) -> {named_struct(distance=squared_distance, number='number')})"
    return f"array_min({distances}).number"


def _lloyd_step(tracks: DataFrame, centroids: DataFrame) -> DataFrame:
    """Update centroids to their cluster means, unless so few tracks would be reassigned that the storm has converged."""
    assignments = tracks.join(centroids, STORM_KEY).select(
        *STORM_KEY,
        "features",
        pushdown_barrier(number=_nearest_centroid_expr("centres")),
    )
    means = materialize(
        assignments.selectExpr(
            *STORM_KEY, "number", "posexplode(features) AS (axis, part)"
        )
        .groupBy(*STORM_KEY, "number", "axis")
        .agg(*aliased_columns(part="avg(part)"))
        .groupBy(*STORM_KEY, "number")
        .agg(
            *aliased_columns(centre="sort_array(collect_list(struct(axis, part))).part")
        )
        .groupBy(*STORM_KEY)
        .agg(*aliased_columns(means="sort_array(collect_list(struct(number, centre)))"))
    )
    n_reassigned = (
        f"count_if(means[{_nearest_centroid_expr('means.centre')}].number != number)"
    )
    is_unconverged = f"{_CONVERGENCE_DIVISOR} * {n_reassigned} >= count(*)"
    convergence_status = (
        assignments.join(means, STORM_KEY)
        .groupBy(*STORM_KEY)
        .agg(*aliased_columns(is_open=is_unconverged))
    )
    return (
        centroids.drop("is_open")
        .join(means, STORM_KEY)
        .join(convergence_status, STORM_KEY)
        .selectExpr(
            *STORM_KEY, "if(is_open, means.centre, centres) AS centres", "is_open"
        )
    )


def _init_centroids(tracks: DataFrame, k: int, task_tracks: int) -> DataFrame:
    """Compute initial centroids from a coreset of each storm's tracks, built by repeated blockwise reduction."""
    coreset = tracks.selectExpr(*STORM_KEY, "features", "1D AS weight")
    coreset_size = max(task_tracks // _REDUCTION_FACTOR, k)
    max_blocks = None
    while max_blocks not in (0, 1):
        block_counts = coreset.groupBy(*STORM_KEY).agg(
            *aliased_columns(n_blocks=f"ceil(count(*) / {task_tracks})")
        )
        bucketed = coreset.join(block_counts, STORM_KEY).withColumns(
            derived_columns(block="pmod(xxhash64(features), n_blocks)")
        )
        merged = bucketed.groupBy(*STORM_KEY, "block", "features").agg(
            *aliased_columns(weight="sum(weight)")
        )
        blocks = repartition_by_key(merged, *STORM_KEY, "block").groupBy(
            *STORM_KEY, "block"
        )
        (max_blocks,) = block_counts.selectExpr("coalesce(max(n_blocks), 0)").first()
        coreset = materialize(
            blocks.applyInArrow(
                lambda group: build_coreset(group, STORM_KEY, coreset_size),
                coreset.schema.toNullable(),
            )
        )
    schema = "basetime timestamp_ntz, sid string, centres array<array<double>>"
    return (
        repartition_by_key(coreset, *STORM_KEY)
        .groupBy(*STORM_KEY)
        .applyInArrow(
            lambda group: compute_initial_centres(group, STORM_KEY, k), schema
        )
    )


def cluster_tracks(
    features: DataFrame, k: int = 3, task_tracks: int = 8192, max_steps: int = 100
) -> DataFrame:
    """Cluster each storm's tracks into at most `k` scenarios, each identified by its lowest track id.

    Every track contributes to the initial centroids, and no task holds much more than `task_tracks` tracks.
    Distributed Lloyd iterations then run over all tracks until each storm converges. Raises `ConvergenceError` if
    any storm has not converged after `max_steps`.
    """
    if task_tracks < 4 * k:
        raise ValueError(
            f"Summaries of {k} scenarios need tasks of at least {4 * k} tracks"
        )
    tracks = materialize(features.filter(all_not_null(*STORM_KEY)))
    centroids = materialize(_init_centroids(tracks, k, task_tracks)).withColumns(
        derived_columns(is_open="true")
    )
    for _ in range(max_steps):
        updated_centroids = _lloyd_step(tracks, centroids.filter("is_open"))
        centroids, n_unconverged = materialize_counted(
            centroids.filter("NOT is_open").unionByName(updated_centroids), "is_open"
        )
        if not n_unconverged:
            break
    else:
        raise ConvergenceError(
            f"Some storms' scenarios still changed after {max_steps} steps"
        )

    assignments = tracks.join(centroids, STORM_KEY).select(
        "track_id",
        *STORM_KEY,
        pushdown_barrier(number=_nearest_centroid_expr("centres")),
    )
    clusters = (
        assignments.groupBy(*STORM_KEY, "number")
        .agg(*aliased_columns(scenario="min(track_id)", size="count(*)"))
        .withColumns(
            derived_columns(n_tracks="sum(size) OVER (PARTITION BY basetime, sid)")
        )
    )
    return assignments.join(clusters, [*STORM_KEY, "number"]).selectExpr(
        "track_id", *STORM_KEY, "n_tracks", "scenario", "size / n_tracks AS share"
    )
