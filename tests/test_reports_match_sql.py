"""Check every report that has a reference SQL query against DuckDB, on both sample and edge-case tables."""

import inspect

import pytest

from galecast.queries import views
from galecast.queries.index import REPORTS
from tests.compare import run_duckdb_query, assert_same_rows

REPORT_SQL = {
    name: sql
    for name, report in REPORTS.items()
    if (sql := getattr(inspect.getmodule(report), f"{name.upper()}_SQL", None))
    and report is not views.storm_impact
}
SIZE_DEPENDENT_REPORTS = [
    "wind_field",
    "corridor_cells",
    "track_strike_map",
    "assign_country",
    "exposure_by_hex_cell",
    "country_lookup",
    "latest_intensity",
    "warning_regions",
    "run_reload",
]


@pytest.mark.parametrize("data_dir", ["tiny", "awkward"], indirect=True)
@pytest.mark.parametrize("name", REPORT_SQL)
def test_report_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        REPORTS[name](spark, data_dir), run_duckdb_query(data_dir, REPORT_SQL[name])
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_REPORTS)
def test_report_matches_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, no_broadcasts, name
):
    assert_same_rows(
        REPORTS[name](spark, awkward_dir),
        run_duckdb_query(awkward_dir, REPORT_SQL[name]),
    )


def test_storm_impact_matches_reference_sql(spark, data_dir):
    impact = views.storm_impact(spark, data_dir).toArrow()
    assert impact.num_rows and not impact["map_cell"].null_count
    assert_same_rows(
        impact.drop_columns("map_cell"),
        run_duckdb_query(data_dir, views.STORM_IMPACT_SQL),
    )
