"""Migrate a populated store from any grid to the global hexagon grid, including its exposure and full archive."""

from functools import partial

from pyspark.sql import DataFrame

from galecast.domain import HEX_RESOLUTION, STORM_KEY
from galecast.functions.columns import (
    derived_columns,
    finite_or_null,
    is_finite,
    aliased_columns,
    all_not_null,
)
from galecast.functions.geometry import is_valid_position
from galecast.operators.hex_geometry import with_centre, with_hex_cell
from galecast.operators.joins import left_join_nullable_key
from galecast.plans.archive import ARCHIVE, write_archive
from galecast.plans.staging import SERIES_KEY
from galecast.session import run_in_parallel
from galecast.sources.store import Transaction, Store


def _split_migratable_rows(
    df: DataFrame, value_column: str, moves: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split into migratable rows with their target `hexagon` and rejected rows with a `reason`."""
    reason = (
        f"CASE WHEN NOT {all_not_null(*df.columns)} THEN 'null' WHEN NOT {is_finite(value_column)} THEN 'not_finite'"
        " WHEN hexagon IS NULL THEN 'unknown_cell_id' END"
    )
    targets = moves.selectExpr("old_cell_id AS cell_id", "cell_id AS hexagon")
    validated = left_join_nullable_key(df, targets, "cell_id").withColumns(
        derived_columns(reason=reason)
    )
    return validated.filter("reason IS NULL").drop("reason"), validated.filter(
        "reason IS NOT NULL"
    ).drop("hexagon")


def _migrate_cells(change: Transaction, cells: DataFrame, moves: DataFrame) -> None:
    merged = (
        cells.withColumnRenamed("cell_id", "old_cell_id")
        .join(moves, "old_cell_id")
        .groupBy("cell_id")
        .agg(
            *aliased_columns(
                dist_coast=f"avg({finite_or_null('dist_coast')})",
                country_id="mode(country_id, true)",
            )
        )
    )
    change.replace("grid_cells", with_centre(merged))


def _migrate_exposure(change: Transaction, moves: DataFrame) -> None:
    migratable, rejected = _split_migratable_rows(
        change.read("cell_exposure"), "exposure", moves
    )
    means = migratable.groupBy("hexagon", "cell_id").agg(
        *aliased_columns(exposure="avg(exposure)")
    )
    change.append("rejected_exposure", rejected)
    change.replace(
        "cell_exposure",
        means.groupBy(*aliased_columns(cell_id="hexagon")).agg(
            *aliased_columns(exposure="sum(exposure)")
        ),
    )


def _merge_series_by_hexagon(series: DataFrame) -> DataFrame:
    return (
        series.withColumns(derived_columns(cell_id="hexagon"))
        .groupBy(*SERIES_KEY)
        .agg(*aliased_columns(value="avg(value)"))
    )


def _migrate_series(change: Transaction, moves: DataFrame) -> None:
    for table in filter(change.has, ("wind_series", "series_staging")):
        migratable, rejected = _split_migratable_rows(
            change.read(table), "value", moves
        )
        append_rejected = partial(change.append, "rejected_series", rejected)
        run_in_parallel(
            change.spark,
            append_rejected,
            partial(change.replace, table, _merge_series_by_hexagon(migratable)),
        )
    if change.has(ARCHIVE):
        migratable, _ = _split_migratable_rows(
            change.read(ARCHIVE).drop("storm"), "value", moves
        )
        write_archive(change, _merge_series_by_hexagon(migratable))


def _migrate_stream_tables(change: Transaction, moves: DataFrame) -> None:
    """Remap cell ids in the streaming state tables to prevent duplicate alerts and double counting."""

    def remap_cell_ids(df: DataFrame) -> DataFrame:
        return (
            df.withColumnRenamed("cell_id", "old_cell_id")
            .join(moves, "old_cell_id")
            .drop("old_cell_id")
        )

    if change.has("gale_alert_members"):
        members = remap_cell_ids(change.read("gale_alert_members")).groupBy(
            *STORM_KEY, "cell_id", "word"
        )
        change.replace(
            "gale_alert_members",
            members.agg(*aliased_columns(members="bit_or(members)")),
        )
        change.replace(
            "gale_alerts", remap_cell_ids(change.read("gale_alerts")).distinct()
        )
    if change.has("country_peak_cells"):
        cell_id_expr = "explode(filter(sequence(64 * word, 64 * word + 63), id -> getbit(cells, int(id & 63)) = 1))"
        group_keys = [*STORM_KEY, "country_id", "window_start"]
        cells = remap_cell_ids(
            change.read("country_peak_cells").selectExpr(
                *group_keys, "value", f"{cell_id_expr} AS cell_id"
            )
        )
        bitset_aggregates = aliased_columns(
            cells="bit_or(shiftleft(1L, int(cell_id & 63)))", value="max(value)"
        )
        change.replace(
            "country_peak_cells",
            cells.groupBy(
                *group_keys, *aliased_columns(word="shiftright(cell_id, 6)")
            ).agg(*bitset_aggregates),
        )
        peak_aggregates = aliased_columns(
            peak_wind="max(value)", n_cells="sum(bit_count(cells))"
        )
        change.replace(
            "country_peaks",
            change.read("country_peak_cells")
            .groupBy(*group_keys)
            .agg(*peak_aggregates),
        )


def migrate_to_hexagons(store: Store, resolution: int = HEX_RESOLUTION) -> None:
    """Map each cell to its containing hexagon and atomically migrate every table that references cell ids.

    Each hexagon gets the sum of its cells' mean exposures, the average of their series values and coast distances,
    and their most common country. `cell_moves` stores the id mapping. Rows with a null, a non-finite value or no
    matching valid cell go to `rejected_series` and `rejected_exposure`. The next refresh rewrites the snapshots.
    """
    with store.change() as change:
        cells = change.read("grid_cells").filter(is_valid_position())
        indexed = with_hex_cell(
            cells.selectExpr("cell_id AS old_cell_id", "lon", "lat"),
            "cell_id",
            resolution,
        )
        change.replace("cell_moves", indexed.select("old_cell_id", "cell_id"))
        moves = change.read("cell_moves")
        run_in_parallel(
            store.spark,
            partial(_migrate_cells, change, cells, moves),
            partial(_migrate_exposure, change, moves),
            partial(_migrate_series, change, moves),
            partial(_migrate_stream_tables, change, moves),
        )
