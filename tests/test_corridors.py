"""Tests that repeated snapping only rechecks areas that may still have unsnapped crossings."""

import random

from mapseam.operators import grid
from mapseam.operators.crossings import find_unsnapped_candidates
from mapseam.operators.shapes import plain_segments
from tests.tables import EAST, NORTH, line


def test_corridor_covers_fine_cells_without_materializing_them(spark, layer):
    segments = plain_segments(layer(line("0 0, 60 45, 60 3, 7 3")))
    corridor = grid.Corridor.along(segments, 0.03)
    rng = random.Random(6)
    assert corridor.cells.count() < 20
    coords = [
        (EAST + rng.uniform(-2, 62), NORTH + rng.uniform(-2, 47)) for _ in range(5000)
    ]
    points = spark.createDataFrame(coords, "x double, y double")
    indexed = points.selectExpr("*", f"{grid.cell_of('x', 'y', 0.5)} AS cell")
    expected = indexed.join(
        grid.explode_cells(segments, 0.5, 0.03), "cell", "left_semi"
    ).drop("cell")
    assert sorted(corridor.points(points).collect()) == sorted(expected.collect()) != []


def test_crossing_at_shared_vertex_with_equal_height_is_not_a_candidate(layer):
    lines = layer(line("0 0, 4 0, 9 0"), line("0 1, 4 1, 9 1", z=6.0), line("0 2, 9 2"))
    candidates = find_unsnapped_candidates(
        lines, layer(line("4 -1, 4 0, 4 1, 4 2, 4 3"))
    )
    assert sorted(row.identificador for row in candidates.collect()) == [1, 2]
