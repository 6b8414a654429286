"""Sorting rows takes many times their on-disk size, so tasks write to the run partitions without sorting."""

import re
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from tests.compare import assert_same_rows
from tests.executions import executed_plans, filter_write_plans
from tests.rows import at, member, table, collect_sorted_tuples, make_wind_row


def detect_sorts_by_run(plans: list[str]) -> list[bool]:
    return [bool(re.search(r"Arguments: \[basetime#\d+ ASC", plan)) for plan in plans]


@pytest.mark.parametrize("n_runs", [3, 40])
def test_append_partitions_unsorted_null_and_duplicate_rows_by_run(
    spark, store, n_runs
):
    runs = [None, *(at(12 * i) for i in range(1, n_runs))]
    winds_df = table(
        spark,
        "wind_series",
        [make_wind_row(key, key, run=run) for key in (1, None, 1, 2) for run in runs],
    )
    with store.change() as change:
        assert set(
            change.append("wind_series", winds_df.coalesce(1), rebalance=False)
        ) == set(runs)
        assert change.append("wind_series", winds_df.limit(0), rebalance=False) == []
    assert_same_rows(store.read("wind_series"), winds_df)
    assert collect_sorted_tuples(store.read("wind_series", [None]), "track_id") == [
        (None,),
        (1,),
        (1,),
        (2,),
    ]
    assert n_runs <= len(store.read("wind_series").inputFiles()) < 2 * n_runs


def test_append_still_sorts_when_writing_subpartitions(spark, store, tmp_path):
    members_df = table(spark, "storm_members", map(member, range(80))).coalesce(1)
    with executed_plans(spark) as plans, store.change() as change:
        change.append(
            "latest_members", members_df, {"storm": "track_id % 40"}, rebalance=False
        )
    assert detect_sorts_by_run(filter_write_plans("latest_members", plans)) == [True]
    assert [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ] == [2] * 40


def test_concurrent_write_is_partitioned_correctly_after_transaction_ends(
    spark, store, tmp_path
):
    started_marker = tmp_path / "begun"
    release_marker = tmp_path / "ended"

    def block_until_released(batches):
        started_marker.touch()
        while not release_marker.exists():
            time.sleep(0.05)
        yield from batches

    df = (
        spark.range(30, numPartitions=1)
        .mapInArrow(block_until_released, "id long")
        .selectExpr("id", "id % 3 AS folder")
    )
    with ThreadPoolExecutor() as pool:
        with store.change():
            write_future = pool.submit(
                df.hint("rebalance", "id").write.partitionBy("folder").csv,
                str(tmp_path / "out"),
            )
            while not (started_marker.exists() or write_future.done()):
                time.sleep(0.05)
        release_marker.touch()
    write_future.result()
    assert collect_sorted_tuples(
        spark.read.csv(str(tmp_path / "out")).groupBy("folder").count()
    ) == [(0, 10), (1, 10), (2, 10)]


def test_failed_transaction_restores_session_config(spark, store):
    with pytest.raises(ValueError, match="colour"), store.change() as change:
        assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 1
        change.append("wind_series", spark.sql("SELECT 'red' AS colour"))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
