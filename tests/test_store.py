import pytest

from galecast.schemas import TABLE_SCHEMAS
from galecast.sources.store import ConcurrentModificationError, Store
from galecast.sources.tables import TableFolder, import_tables, open_tables
from tests.compare import assert_same_rows
from tests.rows import at, member, table, collect_sorted_tuples


def add_members(store, *members):
    with store.change() as change:
        change.append("storm_members", table(store.spark, "storm_members", members))


def test_imported_tables_read_back_unchanged(spark, store, awkward_dir):
    source = TableFolder(spark, awkward_dir)
    table_names = [
        "storm_members",
        "track_points",
        "wind_series",
        "countries",
        "cell_exposure",
    ]
    import_tables(source, store, *table_names)
    for name in table_names:
        assert_same_rows(
            open_tables(spark, store.root.location)
            .read(name)
            .select(TABLE_SCHEMAS[name].names),
            source.read(name),
        )


def test_append_resolves_columns_by_name_and_fills_missing_with_null(spark, store):
    with store.change() as change:
        change.append(
            "series_types", spark.sql("SELECT 'hazard' AS kind, 7 AS type_id")
        )
        with pytest.raises(ValueError, match="colour"):
            change.append("series_types", spark.sql("SELECT 'red' AS colour"))
    assert collect_sorted_tuples(store.read("series_types")) == [(7, "hazard", None)]


def test_failed_transaction_commits_no_tables(spark, store):
    with pytest.raises(Exception, match="disk full"), store.change() as change:
        change.append("storm_members", table(spark, "storm_members", [member(1)]))
        change.append(
            "track_points",
            spark.range(1).selectExpr("bigint(raise_error('disk full')) AS track_id"),
        )
    assert store.version() == 0 and store.read("storm_members").isEmpty()


def test_read_and_replace_touch_only_selected_run_partition(spark, store):
    add_members(
        store, member(1, run=at(0)), member(2, run=at(2.5)), member(3, run=None)
    )
    old_snapshot = store.snapshot()
    with store.change() as change:
        change.replace(
            "storm_members",
            table(spark, "storm_members", [member(4, run=at(2.5))]),
            [at(2.5)],
        )
    assert collect_sorted_tuples(
        store.read("storm_members"), "track_id", "basetime"
    ) == [(1, at(0)), (3, None), (4, at(2.5))]
    assert len(store.read("storm_members", [at(0)]).inputFiles()) == 1
    assert (
        store.read("storm_members", [at(0)]).inputFiles()
        == old_snapshot.read("storm_members", [at(0)]).inputFiles()
    )
    assert collect_sorted_tuples(old_snapshot.read("storm_members"), "track_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert [
        spark.read.parquet(folder).first().track_id for folder in store.unused_folders()
    ] == [2]


def test_concurrent_transactions_conflict_only_on_same_table(spark, store):
    concurrent_store = Store(spark, store.root.location)
    with store.change() as change:
        change.append("series_types", table(spark, "series_types", [(1,)]))
        add_members(concurrent_store, member(1))
    with pytest.raises(ConcurrentModificationError), store.change() as change:
        change.append("storm_members", table(spark, "storm_members", [member(2)]))
        add_members(concurrent_store, member(3))
    assert (
        collect_sorted_tuples(store.read("storm_members"), "track_id") == [(1,), (3,)]
        and store.read("series_types").count() == 1
    )


def test_reopened_store_loads_latest_version(spark, store):
    for number in range(1, 12):
        with store.change() as change:
            change.note("counter", {"number": number})
        assert Store(spark, store.root.location).snapshot().notes("counter") == {
            "number": number
        }
