"""Small synthetic versions of all tables, covering the edge cases that their schemas allow.

The data includes storms on the antimeridian and near the pole, borders through tile corners, negative IDs and member
numbers, empty and malformed codes, timestamps not aligned to the time step, rows assigned to the wrong run, and nulls,
NaNs and duplicates throughout.
"""

import math
import random
from datetime import timedelta
from itertools import product

import pyarrow.parquet as pq

from tests.rows import (
    make_arrow_table,
    at,
    make_box,
    make_fix,
    make_hex_id,
    member,
    make_message,
    make_ring,
    make_wind_row,
)

NAN, INF = math.nan, math.inf
RUN_HOURS = (-24, -12, 0)
# Storm ID, name, initial (lon, lat) and velocity in degrees per hour.
STORMS = [
    ("07W", "zinvoreth", (178.03, 14.01), (0.11, 0.04)),
    ("07w", ' a, "b"\nç ', (2.07, -14.02), (-0.1, -0.05)),
    ("", "", (-31.01, 77.03), (0.9, 0.29)),
    ("a/%", None, (60.01, 0.53), (0.02, -0.04)),
]


def _inject_edge_values(
    rng: random.Random, rows: list[dict], share: float, **edge_values: list
) -> list[dict]:
    """Replace a random fraction (`share`) of each named column with edge-case values, in place."""
    for row, (column, values) in product(rows, edge_values.items()):
        if rng.random() < share:
            row[column] = rng.choice(values)
    return rows


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _position(storm, hours: float, drift: tuple[float, float]) -> tuple[float, float]:
    (lon, lat), (lon_per_hour, lat_per_hour) = storm[2:]
    lon += (lon_per_hour + drift[0]) * (hours + 24)
    return (lon + 180) % 360 - 180, min(
        lat + (lat_per_hour + drift[1]) * (hours + 24), 89.7
    )


def _generate_countries(rng: random.Random) -> list[dict]:
    def make_star_ring(lon, lat, max_radius):
        angles = [2 * math.pi * step / 40 for step in range(40)]
        radii = [max_radius * rng.uniform(0.3, 1) for _ in angles]
        return make_ring(
            *(
                (lon + r * math.cos(a), lat + r * math.sin(a))
                for a, r in zip(angles, radii)
            )
        )

    geometries = [
        [
            [make_box(178.5, 13, 180, 17), make_box(179, 14, 179.5, 14.5)],
            [make_box(-180, 13.5, -178.25, 16)],
        ],
        [[make_box(179.25, 14.25, 179.5, 14.5)]],
        [
            [make_star_ring(-176.5, 16, 2.5)[::-1]],
            [make_star_ring(-1, -16, 2), make_star_ring(-1, -16, 0.5)],
        ],
        [
            [make_ring((177, 12), (180, 15.1), (177, 18))],
            [make_box(177.5, 14.5, 179.9, 15.2)],
        ],
        [[make_box(-20, 80, 30, 90)]],
        None,
        [],
    ]
    codes = ["004", "-99", " +7 ", "n/a", None, "99999999999", "٣"]
    hex_covers = [
        [make_hex_id(4, 0, 0, 0, 0), make_hex_id(4, 0, 0, 0, 0, 2)],
        [make_hex_id(4)] * 2,
        [make_hex_id(20, 1, 1, 1, 1, 1, 1, 0)],
        [],
    ]
    hex_strings = [[f" {cell:X}" for cell in cover] for cover in hex_covers] + [
        None,
        [None, "x", f"{make_hex_id(20, 1):x}"],
        None,
    ]
    return [
        (index - 2, f"C{index}" if index else None, *fields)
        for index, fields in enumerate(zip(codes, geometries, hex_strings))
    ]


def _generate_cells(rng: random.Random) -> list[dict]:
    coords = [
        ((lon / 2 + 180) % 360 - 180, lat / 2)
        for lon in range(340, 390)
        for lat in range(14, 50, 2)
    ]
    coords += [
        (lon + 0.25, lat + 0.25) for lon in range(-12, 10) for lat in range(-25, -6)
    ]
    coords += [
        (float(lon), float(lat))
        for lon in range(-180, 180, 9)
        for lat in range(72, 91, 2)
    ]
    cells = [
        dict(
            cell_id=7 * index - 500,
            lon=lon,
            lat=lat,
            dist_coast=rng.uniform(0, 300),
            country_id=rng.randrange(-2, 6),
        )
        for index, (lon, lat) in enumerate(coords)
    ]
    return _inject_edge_values(rng, cells, 0.2, dist_coast=[None], country_id=[None])


def _generate_feed(rng: random.Random) -> list[dict]:
    off_grid_storm = ("99X", "nowhere", (100.0, -50.0), (0.1, 0))
    messages = []
    for run, storm, member_no in product(
        (0, 12), [*STORMS, off_grid_storm], [0, 1, 1, 2, -3, 51, None]
    ):
        drift = rng.gauss(0, 0.02), rng.gauss(0, 0.02)
        times = [
            run + hours
            for hours in (0, 2.5, 6, 6, 12, 13.000001, 18, 24)
            if rng.random() < 0.8
        ]
        fixes = [
            make_fix(
                time,
                *_position(storm, time, drift),
                rng.uniform(930, 1000),
                rmw=rng.uniform(15, 120),
            )
            for time in times
        ]
        _inject_edge_values(
            rng,
            fixes,
            0.04,
            valid_time=[None],
            lon=[None, NAN, 181.0],
            lat=[-999.0, INF],
        )
        _inject_edge_values(
            rng,
            fixes,
            0.06,
            central_pressure=[NAN, None, 1010.0, -INF],
            rmw_km=[0.0, None, INF],
        )
        rng.shuffle(fixes)
        received_at = at(run) + timedelta(hours=rng.choice([7, 12, 12.001, 30]))
        messages.append(
            make_message(
                len(messages) - 5,
                fixes,
                storm[0],
                member_no,
                at(run),
                storm_name=storm[1],
                received_at=received_at,
            )
        )
    stationary_fixes = [make_fix(0, 180.0, 15.0), make_fix(6, -180.0, 15.0)]
    opposite_lon_fixes = [make_fix(0, 10.3, -9.1), None, make_fix(12, -169.7, -9.1)]
    _inject_edge_values(
        rng,
        messages,
        0.06,
        sid=[None, "07WX"],
        is_ensemble=[None],
        fixes=[None, [], [None], stationary_fixes[:1]],
    )
    short_track_message = make_message(
        102, [make_fix(12, 175.1, 12.3), make_fix(13, 175.2, 12.3)], "brf", run=at(12)
    )
    return _add_duplicates(
        rng,
        [
            make_message(100, stationary_fixes, "sta"),
            make_message(101, opposite_lon_fixes, "opp"),
            short_track_message,
            *messages,
        ],
    )


def _generate_stored_runs(
    rng: random.Random, cells: list[dict]
) -> tuple[list, list, list]:
    members, points, winds = [], [], []
    for run, (storm_index, storm) in product(RUN_HOURS, enumerate(STORMS)):
        nearby_cells = [cell for cell in cells if abs(cell["lat"] - storm[2][1]) < 14]
        for member_no in [
            0,
            0,
            -70,
            -6,
            1,
            58,
            *range(1, 51 if storm_index == 0 else 7),
        ]:
            track_id = 3 * len(members) - 20
            insert_time = rng.choice([None, at(run + 8), at(run + 9)])
            members.append(
                member(
                    track_id,
                    member_no,
                    storm[0],
                    at(run),
                    storm_name=storm[1],
                    insert_time=insert_time,
                )
            )
            drift = rng.gauss(0, 0.01), rng.gauss(0, 0.01)
            for hours in (
                run + lead for lead in (0, 2.5, 3, 6, 12, 24, 36) if rng.random() < 0.95
            ):
                lon, lat = _position(storm, hours, drift)
                points.append(
                    dict(
                        track_id=track_id,
                        valid_time=at(hours),
                        lon=round(lon, 1),
                        lat=round(lat, 1),
                    )
                )
                winds += [
                    make_wind_row(
                        cell["cell_id"],
                        track_id,
                        rng.choice([18.0, 25.7, 26.0, 40.0]),
                        hours,
                        at(run),
                        storm[0],
                    )
                    for cell in nearby_cells
                    if abs(cell["lat"] - lat) < 1.1
                    and abs((cell["lon"] - lon + 180) % 360 - 180)
                    * math.cos(math.radians(lat))
                    < 0.6
                ]
    _inject_edge_values(
        rng, members, 0.02, basetime=[None], ensemble_no=[None], is_ensemble=[None]
    )
    points += [point | dict(lat=point["lat"] - 0.1) for point in rng.sample(points, 40)]
    _inject_edge_values(
        rng,
        points,
        0.01,
        track_id=[None, 9999],
        valid_time=[None],
        lon=[None, NAN, 180.0, 1e300],
        lat=[None, -INF, 91.0],
    )
    return members, _add_duplicates(rng, points), winds


def _corrupt_series(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + [row | dict(value=33.0) for row in rng.sample(rows, len(rows) // 20)]
    null_keys = dict(cell_id=[None], track_id=[None], valid_time=[None])
    return _add_duplicates(
        rng,
        _inject_edge_values(
            rng,
            rows,
            0.02,
            **null_keys,
            type_id=[None, 2, 3],
            value=[None, NAN, INF, 17.5, -1.0],
        ),
    )


def _generate_vectors(rng: random.Random, members: list[dict]) -> list[dict]:
    def generate_components():
        return [rng.choice([10.5, 14.0, -30.0, None, NAN, INF]) for _ in range(12)]

    rows = [
        dict(
            track_id=row["track_id"],
            valid_time=at(3),
            cell_ids=[None, *range(11)],
            u=generate_components(),
            v=generate_components(),
        )
        for row in members
    ]
    return _add_duplicates(
        rng,
        _inject_edge_values(
            rng,
            rows,
            0.1,
            track_id=[9999],
            cell_ids=[None, []],
            u=[None, [20.0]],
            v=[[]],
        ),
    )


def _generate_pixels(rng: random.Random) -> list[tuple]:
    pixels = []
    for layer, pixels_per_degree, half_width in [
        ("coast", 24, 12),
        ("assets", 120, 22),
        ("other", 24, 1),
    ]:
        for row, column in product(range(-half_width, half_width), repeat=2):
            value = rng.choice([rng.uniform(1, 100)] * 9 + [0.0, -2.0, None, NAN, INF])
            in_nodata_region = layer == "coast" and abs(row) + abs(column) < 7
            if rng.random() < 0.95:
                pixels.append(
                    (
                        layer,
                        105 * pixels_per_degree + row,
                        column % (360 * pixels_per_degree),
                        None if in_nodata_region else value,
                    )
                )
    return _add_duplicates(rng, [*pixels, ("coast", 10, 10, None)])


def _generate_hexagons(rng: random.Random) -> list[dict]:
    paths = list(product(range(7), repeat=2))
    hex_ids = [make_hex_id(4, 0, 0, 0, 0, *path) for path in paths] + [
        make_hex_id(20, 1, 1, 1, 1, *path) for path in paths[:30]
    ]
    hex_strings = [
        rng.choice(["{:x}", "{:X}", " {:x} "]).format(cell)
        for cell in hex_ids + hex_ids[:9] + [make_hex_id(20, 1), make_hex_id(122)]
    ]
    hex_strings += [
        None,
        "",
        "  ",
        "idx",
        " IDX",
        'É,"x"',
        "86283082fffffffg",
        "8" + "f" * 14,
        f"{hex_ids[0] - 1:x}",
    ]
    return [
        dict(
            idx=hex_string,
            lon=(rng.uniform(-0.2, 0.2) + 360) % 360 - 180,
            lat=rng.uniform(14.8, 15.2),
        )
        for hex_string in hex_strings
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    cells = _generate_cells(rng)
    members, points, winds = _generate_stored_runs(rng, cells)
    staging_rows = [
        row | dict(value=50.0, valid_time=rng.choice([row["valid_time"], at(1)]))
        for row in rng.sample(winds, 300)
    ]
    staging_rows += [
        make_wind_row(1, 9999, run=at(-12), sid="new", type_id=9),
        make_wind_row(-500, -20, run=at(24), sid="new"),
    ]
    _inject_edge_values(
        rng, winds, 0.005, basetime=[at(-12)], sid=["zzz"], cell_id=[1], track_id=[9999]
    )
    return {
        "track_feed": _generate_feed(rng),
        "storm_members": members,
        "track_points": points,
        "wind_series": _corrupt_series(rng, winds),
        "series_staging": _corrupt_series(rng, staging_rows),
        "wind_vectors": _generate_vectors(rng, members),
        "series_types": [
            (1, "hazard", "wind"),
            (2, "impact", None),
            (3, "hazard", "wind"),
        ],
        "grid_cells": cells,
        "cell_exposure": [
            (
                rng.choice([cell["cell_id"]] * 30 + [None, 1]),
                rng.choice([0.0, 8.0, 8.0, 1024.0, -4.0, None, NAN]),
            )
            for cell in rng.choices(cells, k=2 * len(cells))
        ],
        "countries": _generate_countries(rng),
        "raster_pixels": _generate_pixels(rng),
        "hex_cells": _add_duplicates(rng, _generate_hexagons(rng)),
    }


def write_edge_case_tables(output_dir, seed: int = 7) -> None:
    for name, rows in generate_edge_case_tables(seed).items():
        pq.write_table(make_arrow_table(name, rows), f"{output_dir}/{name}.parquet")
