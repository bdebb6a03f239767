"""Spatial joins between layers based on how their geometries intersect."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mapseam.frames import aggregate_by
from mapseam.functions.planar import Segment
from mapseam.operators.contacts import (
    A,
    find_self_intersections,
    find_segment_intersections,
    split_segments,
)
from mapseam.operators.containment import points_in_rings, explode_ring_segments
from mapseam.operators.grid import CELL_SIZE
from mapseam.operators.shapes import (
    ascending,
    explode_paths,
    explode_segments,
    plain_segments,
)
from mapseam.sources.scratch import stage

_PAIR_KEYS = ["a_identificador", "b_identificador"]
_PIECE = Segment.named("piece_")


def intersects_join(
    left: DataFrame, right: DataFrame, cell_size: float = CELL_SIZE
) -> DataFrame:
    """Return ``a_identificador, b_identificador, runs_along`` for intersecting lines or rings."""
    intersections = _find_layer_intersections(left, right, cell_size)
    return aggregate_by(intersections, _PAIR_KEYS, "bool_or(runs_along) AS runs_along")


def polygon_line_join(
    polygons: DataFrame, lines: DataFrame, cell_size: float = CELL_SIZE
) -> DataFrame:
    """Return ``a_identificador, b_identificador, meets_boundary`` for lines intersecting polygons.

    A path that intersects no ring is entirely inside or outside, so testing one vertex is enough.
    """
    boundary_matches = _find_layer_intersections(polygons, lines, cell_size).selectExpr(
        *_PAIR_KEYS, "true AS meets"
    )
    start_points = explode_paths(lines.select("identificador", "geometria")).selectExpr(
        "identificador AS b_identificador", "path[0].x AS x", "path[0].y AS y"
    )
    containment_matches = points_in_rings(
        start_points, explode_ring_segments(polygons, "area")
    ).selectExpr(
        "area_id AS a_identificador", "b_identificador", "on_boundary AS meets"
    )
    return aggregate_by(
        boundary_matches.unionByName(containment_matches),
        _PAIR_KEYS,
        "bool_or(meets) AS meets_boundary",
    )


def shared_boundary_join(
    polygons: DataFrame, lines: DataFrame, cell_size: float = CELL_SIZE
) -> DataFrame:
    """Return ``a_identificador, b_identificador, shared_length`` for lines that overlap a ring.

    Each pair's shared segments are split at each other's endpoints and deduplicated, so a
    section traversed twice is counted only once.
    """
    overlaps = _find_layer_intersections(polygons, lines, cell_size).filter(
        "runs_along"
    )
    segment_pair_cols = [name for name in overlaps.columns if name[:2] in ("a_", "b_")]
    shared_segments = stage(
        aggregate_by(
            overlaps,
            segment_pair_cols,
            "min(struct(x, y)) AS low",
            "max(struct(x, y)) AS high",
        )
        .selectExpr(
            *_PAIR_KEYS, *Segment("low.x", "low.y", "high.x", "high.y").columns()
        )
        .distinct()
    )
    split_points = find_self_intersections(shared_segments, _PAIR_KEYS).filter(
        "runs_along"
    )
    pieces = split_segments(
        shared_segments, split_points.selectExpr(*_PAIR_KEYS, *A.columns(), "x", "y")
    )
    distinct_pieces = pieces.select(*_PAIR_KEYS, *_PIECE).distinct()
    return aggregate_by(
        distinct_pieces, _PAIR_KEYS, f"sum({_PIECE.length}) AS shared_length"
    )


def covered_lengths(lines: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return ``identificador, covered_length, area_count`` for lines inside or along polygons.

    Lines are split at every ring, so testing a piece's midpoint classifies the whole piece.
    A piece covered by overlapping polygons is counted only once.
    """
    segment_keys = ["identificador", "part", "pos"]
    segments = explode_segments(lines.select("identificador", "geometria"))
    segments = segments.select(*segment_keys, *Segment.named())
    split_points = find_segment_intersections(
        segments, plain_segments(polygons)
    ).selectExpr(*(f"a_{name} AS {name}" for name in segments.columns), "x", "y")
    midpoints = split_segments(ascending(segments), split_points.distinct()).selectExpr(
        *segment_keys,
        "(piece_x1 + piece_x2) / 2 AS x",
        "(piece_y1 + piece_y2) / 2 AS y",
        f"{_PIECE.length} AS length",
    )
    covered = points_in_rings(
        stage(midpoints), explode_ring_segments(polygons, "area"), computed="true"
    )
    # Unpivot each match into a piece row and an area row to deduplicate both in a single pass.
    unpivoted = covered.selectExpr(
        "identificador",
        "stack(2, struct(part, pos, x, y, length), NULL, NULL, area_id) AS (piece, area_id)",
    )
    return aggregate_by(
        unpivoted.distinct(),
        ["identificador"],
        "sum(piece.length) AS covered_length",
        "int(count(area_id)) AS area_count",
    )


def _find_layer_intersections(
    left: DataFrame, right: DataFrame, cell_size: float
) -> DataFrame:
    sides = (plain_segments(layer, "identificador") for layer in (left, right))
    return find_segment_intersections(*sides, cell_size=cell_size)
