"""The forecast job runs for every micro-batch, so it must avoid redundant scans."""

import re

from galecast.operators.quality import find_orphan_keys
from tests.rows import at, table, collect_sorted_tuples, make_wind_row


def filter_read_plans(table_name: str, plans: list[str]) -> list[str]:
    return [
        plan for plan in plans if re.search(rf"Location: .*/load={table_name}-", plan)
    ]


def test_all_foreign_keys_are_checked_in_one_scan(spark, store):
    wind_rows = [
        make_wind_row(1, 5),
        make_wind_row(5, 5),
        make_wind_row(5, 5),
        make_wind_row(None, None, type_id=None),
        make_wind_row(-3, 1, type_id=5),
    ]
    with store.change() as txn:
        txn.append("wind_series", table(spark, "wind_series", wind_rows))
    parent_dfs = {
        key: spark.range(1, 2).toDF(key) for key in ("cell_id", "track_id", "type_id")
    }
    orphans_df = find_orphan_keys(store.read("wind_series"), parent_dfs)
    assert (
        orphans_df._jdf.queryExecution().executedPlan().toString().count("FileScan")
        == 1
    )
    assert collect_sorted_tuples(orphans_df) == [
        ("cell_id", -3, 1),
        ("cell_id", 5, 2),
        ("track_id", 5, 3),
        ("type_id", 5, 1),
    ]
    assert find_orphan_keys(store.read("series_staging"), parent_dfs).isEmpty()


def test_track_id_ranges_recorded_on_write_match_data(spark, store):
    track_ids_by_run = {
        at(0): [4, 9, 9, None],
        None: [-2],
        at(12): [None],
        at(24): [6, 1],
    }
    winds_df = table(
        spark,
        "wind_series",
        [
            make_wind_row(7, track_id, run=run)
            for run in track_ids_by_run
            for track_id in track_ids_by_run[run]
        ],
    )
    with store.change() as txn:
        txn.replace("wind_series", winds_df, [at(0).isoformat(), None, at(12), at(36)])
        txn.replace("wind_series", winds_df.limit(0), [at(48)])
        txn.append("series_staging", winds_df)
    snapshot = store.snapshot()
    for table_name in ("wind_series", "series_staging"):
        ranges = [
            snapshot.track_ranges(table_name).get(*snapshot.folders(table_name, [run]))
            for run in track_ids_by_run
        ]
        assert ranges == [[4, 9], [-2, -2], None, [1, 6]]
