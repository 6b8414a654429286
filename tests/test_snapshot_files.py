"""Snapshots are partitioned by storm, so per-partition overhead determines how a refresh scales with storm count."""

from galecast.sources.folders import Folder
from tests.rows import member, table, collect_sorted_tuples


def test_storm_partitions_are_retained_without_scanning_and_listed_in_few_tasks(
    spark, store, monkeypatch
):
    sc = spark.sparkContext
    n_storms = 8 * max(sc.defaultParallelism, 5)
    partition_names = {f"storm={n}" for n in range(n_storms)}
    members_df = table(spark, "storm_members", map(member, range(n_storms)))
    with store.change() as change:
        change.append("latest_members", members_df, {"storm": "track_id"})
        change.keep_subfolders("latest_members", partition_names)
        monkeypatch.delattr(Folder, "children")
        change.keep_subfolders("latest_members", partition_names)
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    stored_df = store.read("latest_members")
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert stored_df.count() == n_storms
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("listing")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        0
        < sum(tracker.getStageInfo(stage).numTasks for stage in stages)
        <= n_storms / 2
    )
