"""Tests for partitioning lines into tiles as vertex runs and editing staged lines without a shuffle."""

import random

from mapseam.operators import grid, tiles
from mapseam.operators.shapes import explode_paths, explode_segments
from mapseam.operators.snapping import snap_to_contours
from tests.compare import assert_same_rows
from tests.tables import geometries, line
from tests.traffic import get_shuffle_keys


def test_vertex_runs_map_to_same_cells_as_individual_segments(spark, layer):
    rng = random.Random(5)
    random_paths = [
        [
            (step * n + rng.choice([0, 0.5]), step * rng.randint(-3, 3))
            for n in range(-20, 20)
        ]
        for step in (1, 32, 256)
    ]
    lines_df = layer(
        *map(line, random_paths),
        line("-9000 9000, 9000 -9000"),
        line("5 5, 5 5"),
        line(),
        None
    )
    actual_df = tiles.cell_segments(
        explode_paths(lines_df), 0, spark.range(0).toDF("cell"), 32.0
    )
    expected_df = grid.explode_cells(explode_segments(lines_df).drop("z1", "z2"))
    assert_same_rows(
        actual_df.select(*expected_df.columns).collect(), expected_df.collect()
    )


def test_edits_are_computed_and_applied_without_shuffle(layer, many_partitions):
    snapped = snap_to_contours(layer(line("0 0, 9 0")), layer(line("4 -1, 4 1")))
    assert (
        get_shuffle_keys(snapped.features) == get_shuffle_keys(snapped.contours) == []
    )
    assert geometries(snapped.features) == [line("0 0, 4 0, 9 0")]
    assert geometries(snapped.contours) == [line("4 -1, 4 0, 4 1")]
