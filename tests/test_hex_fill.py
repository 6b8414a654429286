import math
from collections import Counter

import numpy as np
import pytest

from galecast.functions import hexid, icosahedron
from galecast.operators.hex_fill import refine_cells_by_level, fill_with_hexagons
from galecast.operators.hex_geometry import (
    get_neighbour_cells,
    with_boundary,
    with_centre,
)
from galecast.operators.hex_hierarchy import enumerate_cells, compact_cells
from galecast.sources.scratch import materialize
from galecast.sources.tables import read_table
from tests.brute import to_unit_vectors
from tests.rows import make_box, make_ring, table, collect_sorted_tuples

# Covers the poles, the antimeridian, edges through cell centres, overlapping parts, an unclosed ring, and the globe.
EDGE_CASE_POLYGONS = [
    [[make_box(-180, -90, 180, -71)]],
    [[make_box(-181, -91, 181, 91), make_box(-30, -20, 11.25, 0)]],
    [[make_box(150, -40, 180, 70)], [make_box(-180, -30, -160, 60)]],
    [[make_box(0, 0, 40, 40)], [make_box(20, 20, 60, 60)], [make_box(40, 0, 60, 20)]],
    [[make_ring((-170, 89), (170, -89), (175, -89))[:-1], None, []], None, []],
]


@pytest.fixture(scope="module")
def world(spark):
    """Return all cells at resolutions 0, 2 and 4 with their centres."""
    cells_df = (
        enumerate_cells(spark, 0)
        .union(enumerate_cells(spark, 2))
        .union(enumerate_cells(spark, 4))
    )
    return materialize(
        with_centre(cells_df).selectExpr("*", f"{hexid.resolution('cell_id')} AS level")
    )


def test_refinement_scales_with_perimeter_not_area(spark):
    countries_df = table(
        spark,
        "countries",
        [dict(country_id=1, polygons=[[make_ring((0, -30), (70, -10), (20, 45))]])],
    )
    coarse_count, fine_count = (
        level_df.count()
        for level_df in refine_cells_by_level(countries_df, "country_id", 4)[2:4]
    )
    assert fine_count / coarse_count == pytest.approx(math.sqrt(7), rel=0.2)


def test_cell_sizes_are_within_bounds(world):
    cells_pdf = world.toPandas().set_index("cell_id")
    leaves = cells_pdf[cells_pdf.level == 4]
    for level in (0, 2):
        ancestors = cells_pdf.loc[
            leaves.index.to_numpy() & ~(15 << 52)
            | level << 52
            | (1 << 3 * (15 - level)) - 1
        ]
        chords = to_unit_vectors(leaves.lon, leaves.lat) - to_unit_vectors(
            ancestors.lon, ancestors.lat
        )
        assert (
            0.6
            < np.linalg.norm(chords, axis=-1).max()
            / icosahedron.max_descendant_distance(level)
            < 1
        )
    rings = [
        to_unit_vectors(*zip(*row.boundary))
        for row in with_boundary(world.where("level = 2")).collect()
    ]
    assert min(
        np.linalg.norm(np.diff(ring, axis=0), axis=-1).min() for ring in rings
    ) > icosahedron.min_edge_length(2)


def test_adjacency_is_symmetric_and_pentagons_have_five_neighbours(world):
    pairs = set(collect_sorted_tuples(get_neighbour_cells(world.where("level = 2"), 2)))
    assert pairs == {(b, a) for a, b in pairs if a != b}
    assert Counter(Counter(cell for cell, _ in pairs).values()) == {5: 12, 6: 5870}


def test_rejects_out_of_range_resolution(spark):
    with pytest.raises(ValueError, match="between 0 and 15"):
        fill_with_hexagons(table(spark, "countries", []), "country_id", [16])
