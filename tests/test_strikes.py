from galecast.operators import ensemble_tracks
from galecast.session import setting
from tests.rows import RUN, collect_sorted_tuples


def test_strikes_are_colocated_by_storm_and_cell_before_counting(spark, monkeypatch):
    captured_dfs = []
    original_count_members = ensemble_tracks.count_members

    def count_members_spy(strikes_df, *args, **kwargs):
        captured_dfs.append(strikes_df)
        return original_count_members(strikes_df, *args, **kwargs)

    monkeypatch.setattr(ensemble_tracks, "count_members", count_members_spy)
    points_df = spark.range(40 * 50, numPartitions=8).selectExpr(
        *(f"TIMESTAMP_NTZ'{RUN}' AS {name}" for name in ("basetime", "valid_time")),
        *(
            "string(id % 40) AS sid",
            "int(id DIV 40 + 1) AS ensemble_no",
            "0.1D + id / 1e5 AS lon",
            "0.1D AS lat",
        ),
    )
    cells_df = spark.range(3).selectExpr(
        "id AS cell_id", "double(id) AS lon", "0D AS lat"
    )
    probabilities_df = ensemble_tracks.compute_strike_probabilities(points_df, cells_df)
    assert (
        collect_sorted_tuples(probabilities_df, "cell_id", "n_members")
        == [(0, 50)] * 40 + [(1, 50)] * 40
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        partition_assignments = set(
            collect_sorted_tuples(
                captured_dfs[0].selectExpr("spark_partition_id()", "sid", "cell_id")
            )
        )
    assert len(partition_assignments) == 80
