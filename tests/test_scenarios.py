import numpy as np
import pytest

from galecast.operators.models import ConvergenceError
from galecast.operators.scenarios import cluster_tracks
from galecast.queries.sql_parts import POINTS_CTE
from galecast.queries.tracks import track_scenarios
from tests.brute import group_rows, to_unit_vectors
from tests.compare import run_duckdb_query
from tests.rows import RUN

POSITIONS_SQL = f"""
WITH {POINTS_CTE}
SELECT track_id, list(lon ORDER BY valid_time) AS lon, list(lat ORDER BY valid_time) AS lat
FROM points JOIN storm_members USING (track_id)
WHERE is_ensemble AND epoch(valid_time - basetime) / 3600 IN (12, 24, 36) GROUP BY track_id HAVING count(*) = 3
"""


def assert_good_scenarios(rows, features: dict):
    assert sorted(row.track_id for row in rows) == sorted(features)
    n_misassigned = within_cluster_ss = total_ss = 0
    for tracks in group_rows(rows, "basetime", "sid").values():
        clusters = list(group_rows(tracks, "scenario").values())
        cluster_features = [
            np.array([features[row.track_id] for row in cluster])
            for cluster in clusters
        ]
        centroids = np.array([vectors.mean(axis=0) for vectors in cluster_features])
        assert len(clusters) <= 3
        total_ss += np.vstack(cluster_features).var(axis=0).sum() * len(tracks)
        for cluster_idx, (cluster, vectors) in enumerate(
            zip(clusters, cluster_features)
        ):
            expected = (
                min(row.track_id for row in cluster),
                len(tracks),
                len(cluster) / len(tracks),
            )
            assert {(row.scenario, row.n_tracks, row.share) for row in cluster} == {
                expected
            }
            squared_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
            n_misassigned += (
                squared_distances[:, cluster_idx]
                > squared_distances.min(axis=1) + 1e-15
            ).sum()
            within_cluster_ss += squared_distances[:, cluster_idx].sum()
    assert n_misassigned <= len(rows) / 100 and within_cluster_ss <= total_ss / 2


def test_clusters_stored_tracks_into_scenarios(spark, data_dir):
    positions = run_duckdb_query(data_dir, POSITIONS_SQL).to_pylist()
    features = {
        row["track_id"]: to_unit_vectors(row["lon"], row["lat"]).ravel()
        for row in positions
    }
    assert_good_scenarios(track_scenarios(spark, data_dir).collect(), features)


def make_tracks(spark, **features_by_storm: np.ndarray):
    labelled_vectors = [
        (sid, vector)
        for sid, vectors in features_by_storm.items()
        for vector in vectors
    ]
    rows = [
        (track_id, RUN, sid, vector.tolist())
        for track_id, (sid, vector) in enumerate(labelled_vectors)
    ]
    tracks_df = spark.createDataFrame(
        rows,
        "track_id long, basetime timestamp_ntz, sid string, features array<double>",
    )
    return tracks_df, {row[0]: row[3] for row in rows}


def test_storm_exceeding_task_size_converges_over_all_tracks_or_raises(spark):
    vectors = np.random.default_rng(4).normal(size=(900, 2)) * (3, 1)
    tracks_df, features = make_tracks(
        spark, big=vectors, same=np.ones((50, 2)), one=np.ones((1, 2))
    )
    assert_good_scenarios(cluster_tracks(tracks_df, task_tracks=20).collect(), features)
    with pytest.raises(ConvergenceError):
        cluster_tracks(tracks_df, task_tracks=20, max_steps=1)


@pytest.mark.parametrize("task_tracks", [100, 8192])
def test_outlier_tracks_form_separate_scenario(spark, task_tracks):
    tracks_df, _ = make_tracks(
        spark, storm=np.repeat([[0.0, 1.0], [1.0, 0.0]], [4995, 5], axis=0)
    )
    scenarios_df = (
        cluster_tracks(tracks_df, task_tracks=task_tracks)
        .select("scenario", "share")
        .distinct()
    )
    assert sorted(scenarios_df.collect()) == [(0, 0.999), (4995, 0.001)]
