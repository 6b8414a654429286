"""Find each storm's medoid: the track with the smallest mean distance to the other tracks at the same valid times.

Member pairs are never expanded into rows. For a typical ensemble, the positions at each time are collected into a small
array and distances are summed within it. For larger storms, bucketed points give a lower bound on each track's score.
The track with the lowest bound is scored exactly, and tracks whose bound exceeds that score are pruned.
"""

from pyspark.sql import DataFrame

from galecast.domain import ENSEMBLE_SIZE, STORM_KEY
from galecast.functions.columns import derived_columns, double_literal, aliased_columns
from galecast.functions.geometry import squared_chord_to_km, squared_chord, unit_vector
from galecast.operators.ensemble import is_ensemble_member
from galecast.operators.ensemble_tracks import MOMENT, member_points
from galecast.operators.joins import broadcast_if_small, repartition_by_key
from galecast.operators.tiles import Tiling
from galecast.sources.scratch import materialize

MAX_LISTED_TRACKS = 128

_TIE_TOLERANCE_KM = 1e-6
_COARSE_TILING = Tiling(10)


def _bucket_points(vectors: DataFrame) -> DataFrame:
    """Group the `n_all` points at each time into about sqrt(`n_all`) compact buckets with a count `n` and mean vector.

    Each coarse region is split into cubes, which shrink as its points get more numerous or more tightly clustered.
    """
    extent_expr = "3 * sqrt(greatest(1 - pow(avg(x), 2) - pow(avg(y), 2) - pow(avg(z), 2), 1e-15))"
    region_resolutions = (
        vectors.groupBy(*MOMENT, "region")
        .agg(*aliased_columns(n="count(*)", extent=extent_expr))
        .withColumns(
            derived_columns(
                n_all="sum(n) OVER (PARTITION BY basetime, sid, valid_time)"
            )
        )
        .selectExpr(
            *MOMENT,
            "region",
            "n_all",
            "sqrt(greatest(n / sqrt(n_all) - 1, 0D)) / extent AS cubes_per_unit",
        )
    )
    cube_index = ", ".join(f"floor({axis} * cubes_per_unit)" for axis in "xyz")
    return (
        vectors.join(broadcast_if_small(region_resolutions), [*MOMENT, "region"])
        .groupBy(*MOMENT, *aliased_columns(pool=f"xxhash64(region, {cube_index})"))
        .agg(
            *aliased_columns(
                n="count(*)",
                n_all="max(n_all)",
                pool_x="avg(x)",
                pool_y="avg(y)",
                pool_z="avg(z)",
            )
        )
    )


def _score_lower_bounds(vectors: DataFrame) -> DataFrame:
    """Return `n_pairs` and a lower bound (`floor`) on the mean distance for each track that shares times with others.

    Distance is convex, so for any bucketing the distance to a centroid is at most the mean distance to its points.
    """
    total_km = f"sum(n * {squared_chord_to_km(squared_chord('', 'pool_'))})"
    return (
        vectors.join(broadcast_if_small(materialize(_bucket_points(vectors))), MOMENT)
        .groupBy(*STORM_KEY, "track_id")
        .agg(
            *aliased_columns(
                n_pairs="sum(n) - bigint(rint(sum(n / n_all)))", km=total_km
            )
        )
        .filter("n_pairs > 0")
        .selectExpr(*STORM_KEY, "track_id", "n_pairs", "km / n_pairs AS floor")
    )


def _compute_exact_scores(candidates: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the exact `score_km` of the candidate tracks. Distances are summed once per distinct position."""
    position_key = [*MOMENT, "x", "y", "z"]
    candidate_points = materialize(
        vectors.join(candidates.select("track_id", "n_pairs"), "track_id")
    )
    distance_totals = (
        vectors.selectExpr(*MOMENT, "x AS other_x", "y AS other_y", "z AS other_z")
        .join(
            broadcast_if_small(candidate_points.select(*position_key).distinct()),
            MOMENT,
        )
        .groupBy(*position_key)
        .agg(
            *aliased_columns(
                km=f"sum({squared_chord_to_km(squared_chord('', 'other_'))})"
            )
        )
    )
    return (
        candidate_points.join(distance_totals, position_key)
        .groupBy(*STORM_KEY, "track_id")
        .agg(*aliased_columns(score_km="sum(km) / max(n_pairs)"))
    )


def _score_candidates(ensemble: DataFrame) -> DataFrame:
    """Score only the tracks that remain after lower-bound pruning. Works for storms of any size."""
    vectors = materialize(
        ensemble.select(
            *MOMENT,
            "track_id",
            *aliased_columns(region=_COARSE_TILING.tile(), **unit_vector()),
        )
    )
    lower_bounds = materialize(_score_lower_bounds(vectors))
    initial_best = lower_bounds.groupBy(*STORM_KEY).agg(
        *aliased_columns(
            n_tracks="count(*)", best="min(struct(floor, track_id, n_pairs))"
        )
    )
    upper_bounds = _compute_exact_scores(initial_best.select("best.*"), vectors).select(
        *STORM_KEY, "score_km"
    )
    candidates = materialize(
        lower_bounds.join(upper_bounds, STORM_KEY).filter(
            f"floor <= score_km + {double_literal(2 * _TIE_TOLERANCE_KM)}"
        )
    )
    return _compute_exact_scores(candidates, vectors).join(
        initial_best.drop("best"), STORM_KEY
    )


def _score_all_tracks(ensemble: DataFrame) -> DataFrame:
    """Score every track. Only suitable for storms with few tracks."""
    total_km = f"aggregate(places, 0D, (km, other) -> km + {squared_chord_to_km(squared_chord('own.', 'other.'))})"
    return (
        repartition_by_key(
            ensemble.select(*MOMENT, "track_id", *aliased_columns(**unit_vector())),
            *MOMENT,
            growth=10,
        )
        .groupBy(*MOMENT)
        .agg(
            *aliased_columns(
                partners="count(*) - 1",
                places="collect_list(struct(track_id, x, y, z))",
            )
        )
        .selectExpr(
            *STORM_KEY,
            "partners",
            f"inline(transform(places, own -> struct(own.track_id AS track_id, {total_km} AS km)))",
        )
        .filter("partners > 0")
        .groupBy(*STORM_KEY, "track_id")
        .agg(*aliased_columns(score_km="sum(km) / sum(partners)"))
        .withColumns(
            derived_columns(n_tracks="count(*) OVER (PARTITION BY basetime, sid)")
        )
    )


def find_medoid_tracks(
    points: DataFrame,
    members: DataFrame,
    size: int = ENSEMBLE_SIZE,
    max_listed_tracks: int = MAX_LISTED_TRACKS,
) -> DataFrame:
    """Return each storm's medoid track and its `score_km`. Ties within a millimetre go to the smallest track id."""
    large_storms = (
        members.filter(is_ensemble_member(size))
        .groupBy(*STORM_KEY)
        .count()
        .filter(f"count > {max_listed_tracks}")
    )
    if large_storms.isEmpty():
        scores = _score_all_tracks(member_points(points, members, size))
    else:
        small_storm_points, large_storm_points = (
            member_points(points, members.join(large_storms, STORM_KEY, how), size)
            for how in ("anti", "semi")
        )
        scores = _score_all_tracks(small_storm_points).unionByName(
            _score_candidates(large_storm_points)
        )
    return (
        scores.withColumns(
            derived_columns(least_km="min(score_km) OVER (PARTITION BY basetime, sid)")
        )
        .filter(f"score_km <= least_km + {double_literal(_TIE_TOLERANCE_KM)}")
        .groupBy(*STORM_KEY)
        .agg(
            *aliased_columns(
                track_id="min(track_id)",
                score_km="min_by(score_km, track_id)",
                n_tracks="max(n_tracks)",
            )
        )
    )
