import pyarrow.parquet as pq
import pytest

from galecast.sources.folders import Folder
from galecast.streaming import ingest, monitors
from tests.rows import (
    make_arrow_table,
    at,
    member,
    make_message,
    table,
    collect_sorted_tuples,
    make_wind_row,
)


@pytest.fixture
def store(spark, store):
    with store.change() as change:
        change.append(
            "storm_members",
            table(
                spark,
                "storm_members",
                [member(n, n % 100) for n in [*range(1, 51), 101]],
            ),
        )
        change.append(
            "grid_cells",
            table(spark, "grid_cells", [(1, 0, 0, 0, 5), (65, 0, 0, 0, 5), (3, 0, 0)]),
        )
        change.append("series_types", table(spark, "series_types", [(1,)]))
    return store


@pytest.fixture
def deliver(store, tmp_path, monkeypatch):
    """Return a function that writes rows to the landing directory and runs a streaming job on them.

    With `crash`, the first attempt fails just after committing, so the micro-batch is replayed on restart.
    """
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    original_publish = Folder.publish_text

    def publish_then_fail(*args):
        original_publish(*args)
        raise OSError("connection lost")

    def write_and_run(job, table_name: str, rows, crash: bool = False):
        pq.write_table(
            make_arrow_table(table_name, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="connection lost"
            ):
                patch.setattr(Folder, "publish_text", publish_then_fail)
                job(str(landing_dir), store).awaitTermination()
        job(str(landing_dir), store).awaitTermination()

    return write_and_run


def test_series_rows_are_stored_exactly_once(store, deliver):
    null_nan_row = make_wind_row(None, 1, float("nan"), hours=None)
    deliver(
        ingest.load_series,
        "series_staging",
        [make_wind_row(1, 1), make_wind_row(1, 1), null_nan_row, make_wind_row(1, 999)],
        crash=True,
    )
    deliver(
        ingest.load_series,
        "series_staging",
        [make_wind_row(1, 1), null_nan_row, make_wind_row(1, 1, 21.0)],
    )
    assert store.read("wind_series").count() == 3
    assert collect_sorted_tuples(
        store.read("rejected_series"), "track_id", "reason"
    ) == [(999, "unknown_track_id")]
    assert store.snapshot().notes("stream_series")["query_id"]


def test_latest_run_is_replaced_extended_or_unchanged(store, deliver):
    steps = [
        ([member(1, run=None)], []),
        ([member(2), member(3, run=at(-12))], [2]),
        ([member(4, run=at(12))], [4]),
        ([member(4, run=at(12)), member(5, run=at(12)), member(6)], [4, 5]),
        ([member(7, insert_time=at(99))], [4, 5]),
    ]
    for members, expected in steps:
        deliver(ingest.follow_latest_run, "storm_members", members)
        assert [
            row[0]
            for row in collect_sorted_tuples(store.read("latest_run"), "track_id")
        ] == expected


def test_ensemble_completion_time_is_first_arrival_of_last_member(store, deliver):
    columns = ("n_messages", "n_late", "n_members", "last_received", "complete_at")
    early_messages = [make_message(number, None, number=number) for number in range(50)]
    deliver(monitors.watch_run_progress, "track_feed", early_messages, crash=True)
    assert collect_sorted_tuples(store.read("run_progress"), *columns) == [
        (50, 0, 49, at(7), None)
    ]
    late_messages = [
        make_message(60, None, number=50, received_at=at(20)),
        make_message(61, None, number=50, received_at=at(12)),
    ]
    deliver(monitors.watch_run_progress, "track_feed", early_messages + late_messages)
    assert collect_sorted_tuples(store.read("run_progress"), *columns) == [
        (52, 1, 50, at(20), at(12))
    ]


def test_country_peaks_update_incrementally(store, deliver):
    columns = ("basetime", "window_start", "peak_wind", "n_cells")
    deliver(
        monitors.watch_country_peaks,
        "wind_series",
        [
            make_wind_row(1, 1, 30.0),
            make_wind_row(3, 1, 99.0),
            make_wind_row(1, 1, run=at(-12)),
        ],
    )
    assert collect_sorted_tuples(store.read("country_peaks"), *columns) == [
        (at(-12), at(0), 20, 1),
        (at(0), at(0), 30, 1),
    ]
    deliver(
        monitors.watch_country_peaks,
        "wind_series",
        [
            make_wind_row(1, 2),
            make_wind_row(65, 1, hours=5.9),
            make_wind_row(1, 1, hours=6),
        ],
        crash=True,
    )
    assert collect_sorted_tuples(store.read("country_peaks"), *columns) == [
        (at(-12), at(0), 20, 1),
        (at(0), at(0), 30, 2),
        (at(0), at(6), 20, 1),
    ]


def test_alert_is_raised_once_at_25_distinct_members(store, deliver):
    deliver(
        monitors.raise_gale_alerts,
        "wind_series",
        [make_wind_row(1, track_id) for track_id in [*range(1, 25), 101]],
        crash=True,
    )
    assert store.read("gale_alerts").isEmpty()
    deliver(
        monitors.raise_gale_alerts,
        "wind_series",
        [make_wind_row(1, 25), make_wind_row(3, 25)],
        crash=True,
    )
    deliver(monitors.raise_gale_alerts, "wind_series", [make_wind_row(1, 26)])
    assert collect_sorted_tuples(store.read("gale_alerts")) == [(at(0), "01L", 1)]
