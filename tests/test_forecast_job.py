import pyarrow.parquet as pq
import pytest
from galecast.queries.views import latest_intensity
from galecast.sources.store import Transaction
from galecast.streaming.ingest import ingest_forecasts, read_ingested_tracks
from tests.rows import (
    make_arrow_table,
    at,
    make_fix,
    member,
    make_message,
    table,
    collect_sorted_tuples,
    make_wind_row,
)

NEARBY_FIXES = [make_fix(0, 10, 20), make_fix(6, 11, 20)]
MESSAGES = [
    make_message(1, NEARBY_FIXES),
    make_message(2, NEARBY_FIXES[:1], number=2),
    make_message(3, [make_fix(0, 100, 20), make_fix(6, 101, 20)], sid="far"),
    make_message(4, [make_fix(0, 15, 20), make_fix(6, 16, 20)], sid="clm"),
]
CORRECTION_MESSAGE = make_message(5, [*NEARBY_FIXES, make_fix(12, 11.5, 20)])
LATER_RUN_MESSAGE = make_message(6, NEARBY_FIXES, run=at(12))
PUBLISHED_TABLES = ("storm_members", "track_points", "wind_series", "storm_outcomes")


def set_grid(store, cell_id: int):
    with store.change() as txn:
        txn.replace(
            "grid_cells", table(store.spark, "grid_cells", [(cell_id, 10.5, 20.4)])
        )


@pytest.fixture
def store(store):
    set_grid(store, 7)
    return store


@pytest.fixture
def land(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_messages(*messages) -> str:
        pq.write_table(
            make_arrow_table("track_feed", messages),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        return str(landing_dir)

    return write_messages


def test_stream_recovers_from_failed_write_and_applies_late_corrections(
    store, land, monkeypatch
):
    original_append = Transaction.append

    def failing_append(txn, name, *args, **kwargs):
        if name == "series_staging":
            raise OSError("disk full")
        return original_append(txn, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(Transaction, "append", failing_append)
        ingest_forecasts(land(CORRECTION_MESSAGE), store).awaitTermination()
    assert all(store.read(name).isEmpty() for name in PUBLISHED_TABLES)

    ingest_forecasts(land(*MESSAGES), store).awaitTermination()
    assert store.read("track_feed").count() == 5
    assert collect_sorted_tuples(
        read_ingested_tracks(store.snapshot()),
        "sid",
        "message_id",
        "n_points",
        "n_winds",
    ) == [
        ("01L", 5, 5, 5),
        ("clm", 4, 3, 0),
    ]


def test_latest_views_prune_partitions_by_track_id(spark, store):
    runs = [at(12 * i) for i in range(6)]
    wrong_partition_row = make_wind_row(7, 5, 33.0, run=runs[2])
    with store.change() as txn:
        members, winds = zip(
            *(
                (member(n, run=run), make_wind_row(7, n, run=run))
                for n, run in enumerate(runs)
            )
        )
        txn.append("storm_members", table(spark, "storm_members", members))
        txn.append(
            "wind_series", table(spark, "wind_series", [wrong_partition_row, *winds])
        )
    view_df = latest_intensity(spark, store.root.location)
    assert collect_sorted_tuples(view_df, "intensity") == [(20,), (33,)]
    scanned_files = {file for file in view_df.inputFiles() if "wind_series" in file}
    assert scanned_files == set(
        store.read("wind_series", [runs[2], runs[5]]).inputFiles()
    )
