"""Test reports on one small synthetic storm against hand-calculated results.

Cells 1 and 2 are half a degree apart on the equator, and cells 3 and 4 are far away. Their exposures are 100 (the mean
of two rows), 10, missing and 0. Member n has track id n in the first run and 100 + n in the run 12 hours later.
"""

import math

import pyarrow.parquet as pq
import pytest

from galecast.operators.hex_hierarchy import build_id_report
from galecast.queries.index import REPORTS
from galecast.schemas import TABLE_SCHEMAS
from tests.rows import (
    make_arrow_table,
    at,
    make_box,
    make_hex_id,
    member,
    table,
    collect_sorted_tuples,
    make_wind_row,
)

FIRST, SECOND = (at(0), "01L"), (at(12), "01L")
HALF_DEGREE_KM = pytest.approx(6371 * math.pi / 360)
INPUT_ROWS = {
    "grid_cells": [(1, 0, 0, 1, 7), (2, 0.5, 0, 1, 8), (3, 20, 0), (4, 40, 0)],
    "cell_exposure": [(1, 50), (1, 150), (2, 10), (4, 0)],
    "countries": [
        (7, "AAA", "007", [[make_box(0, -1, 3, 1), make_box(1, -0.5, 2, 0.5)]]),
        (8, "BBB", None, [[make_box(3, -2, 4, 1)]]),
        (9,),
    ],
    "storm_members": [
        *(member(n, n) for n in [*range(31), 51]),
        *(member(100 + n, n, run=at(12)) for n in range(3)),
    ],
    "track_points": [
        (1, at(3 * step), lon, 0)
        for step, lon in enumerate([0.5, -1, 0.5, 1.5, 2.5, 3.5])
    ]
    * 2,
    "wind_series": [
        *(
            make_wind_row(1, n, 20 + n, hours=3 if n <= 15 else 12)
            for n in range(1, 31)
        ),
        *(make_wind_row(2, n, 18, hours=6) for n in range(1, 6)),
        *(make_wind_row(3, n, 19, hours=15) for n in range(1, 5)),
        *[make_wind_row(1, 1, 19, hours=0), make_wind_row(2, 1, 30, hours=0)] * 2,
        *(
            make_wind_row(4, 0, 25, hours=9),
            make_wind_row(4, 0, 60, hours=12),
            make_wind_row(4, 51, 70),
            make_wind_row(4, 2, 17.5),
        ),
        *(
            make_wind_row(cell_id, track_id, value, 12, at(12))
            for cell_id, track_id, value in [(4, 100, 22), (1, 101, 24), (2, 101, 26)]
        ),
    ],
}
EXPECTED_RESULTS = {
    "gale_arrival": (
        "hour(basetime) = 0",
        [
            (*FIRST, 1, 30, at(0), at(3), at(12), 0),
            (*FIRST, 2, 5, at(0), at(6), at(6), 0),
            (*FIRST, 3, 4, at(15), at(15), at(15), 15),
        ],
    ),
    "gale_episodes": (
        "track_id = 1 AND cell_id < 3",
        [
            (1, 1, at(0), at(3), 6, 21),
            (1, 2, at(0), at(0), 3, 30),
            (1, 2, at(6), at(6), 3, 18),
        ],
    ),
    "gale_radius": (
        "hour(valid_time) IN (0, 6)",
        [(1, at(0), 2, HALF_DEGREE_KM, 30, 0), (1, at(6), 1, 0, 18, 0)],
    ),
    "ensemble_wind_quantiles": (
        "hour(basetime) = 0",
        [
            (*FIRST, 1, 30, 50, 46, 26, None),
            (*FIRST, 2, 5, 30, 18, None, None),
            (*FIRST, 3, 4, 19, None, None, None),
        ],
    ),
    "run_to_run_change": (
        "true",
        [
            (*SECOND, 1, 1, 15, -0.28),
            (*SECOND, 2, 1, 0, 0.02),
            (*SECOND, 3, 0, 4, -0.08),
        ],
    ),
    "deterministic_vs_ensemble": (
        "true",
        [(*FIRST, 1, 1, 3, 1, 1), (*SECOND, 1, 0, 2, 0, 1)],
    ),
    "warning_regions": ("true", [(*FIRST, 1, 2, 30)]),
    "exposure_timeline": (
        "hour(basetime) = 0",
        [
            (*FIRST, at(hour), current, cumulative)
            for hour, current, cumulative in [
                (0, 2.2, 2.2),
                (3, 30, 30.2),
                (6, 1, 31),
                (12, 30, 61),
                (15, 0, 61),
            ]
        ],
    ),
    "exposure_exceedance": (
        "true",
        [
            *(
                (*FIRST, rank, 110 if rank <= 5 else 100, rank / 50)
                for rank in range(1, 31)
            ),
            (*SECOND, 1, 110, 0.02),
        ],
    ),
    "top_cells_at_risk": (
        "hour(basetime) = 0",
        [(*FIRST, 1, 1, 0, 0, 30, 60), (*FIRST, 2, 2, 0.5, 0, 5, 1)],
    ),
    "best_estimate_footprint": ("true", [("01L", 4, 25, at(9), 2)]),
    "landfalls": ("true", [(1, 1, at(6), 0.5, 0, 7), (1, 2, at(12), 2.5, 0, 7)]),
    "duplicate_keys": (
        "n_rows > 0",
        [
            ("cell_exposure", 4, 1, 1, 1),
            ("storm_members", 35, 0, 0, 0),
            ("track_points", 12, 6, 6, 0),
            ("wind_series", 50, 2, 2, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("worked")
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, INPUT_ROWS.get(name, [])), path / f"{name}.parquet"
        )
    return str(path)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_hand_calculated_result(spark, folder, name):
    predicate, expected = EXPECTED_RESULTS[name]
    assert (
        collect_sorted_tuples(REPORTS[name](spark, folder).filter(predicate))
        == expected
    )


def test_id_report(spark):
    valid_id = make_hex_id(15, 1, 2)
    invalid_pentagon_id = make_hex_id(14, 0, 1)
    raw_ids = [
        f"{valid_id:x}",
        f" {valid_id:X} ",
        f"{invalid_pentagon_id:x}",
        "idx",
        "",
        None,
    ]
    assert collect_sorted_tuples(
        build_id_report(table(spark, "hex_cells", zip(raw_ids)))
    ) == [
        (f"{invalid_pentagon_id:x}", 1, False, None, None, None),
        (f"{valid_id:x}", 2, True, valid_id, 2, 15),
    ]
