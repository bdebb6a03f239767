"""Segment intersection using exact predicates on the stored coordinates.

The orientation tests use the signs of cross products, compensated for rounding error.
They are exact whenever the differences between nearby coordinates are exact, which
holds in any projected coordinate system away from its axes. Shared vertices are
always detected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mapseam.frames import star_except, with_prefix
from mapseam.functions import planar
from mapseam.functions.planar import AscendingSegment, Segment
from mapseam.operators.grid import (
    CELL_SIZE,
    Region,
    SpatialJoinSide,
    cell_join,
    plain_cell_join,
)
from mapseam.operators.shapes import ascending

A = AscendingSegment.named("a_")
B = AscendingSegment.named("b_")
# Larger than the floating-point error in a crossing's offset, but far below coordinate precision,
# so a point exactly halfway between two doubles rounds the same way for any pair of segments.
_ROUNDING_EPSILON = 2.0**-45


def find_segment_intersections(
    left: DataFrame,
    right: DataFrame,
    condition: str = "true",
    cell_size: float = CELL_SIZE,
    within: Region | None = None,
    hot_cells: DataFrame | None = None,
) -> DataFrame:
    """Find the intersection points of left and right segments, for pairs matching ``condition``.

    Keeps both sides' columns, as returned by ``prepare_join_side``, and adds:

    * ``x, y``: the crossing point, or an endpoint of one segment that lies on the other
    * ``crosses``: the point is interior to both segments, so it was computed and rounded
    * ``runs_along``: the segments overlap collinearly, and the point is one end of the overlap

    The result may contain duplicates, so callers must aggregate. Only pairs that share a cell
    ``within`` the given region are tested. ``hot_cells`` is passed to ``cell_join`` as ``crowded``.
    """
    sides = prepare_join_side(left, "a_"), prepare_join_side(right, "b_")
    join_condition = f"{planar.boxes_intersect(A, B)} AND ({condition})"
    restricted_sides = (side._replace(within=within) for side in sides)
    return compute_intersection_points(
        cell_join(
            *restricted_sides, join_condition, cell_size=cell_size, crowded=hot_cells
        )
    )


def find_self_intersections(
    segments: DataFrame, keys: Sequence[str], condition: str = "true"
) -> DataFrame:
    """Like ``find_segment_intersections``, but within each feature. Key columns are not prefixed."""
    sides = prepare_join_side(segments, "a_", keys), prepare_join_side(
        segments, "b_", keys
    )
    return compute_intersection_points(
        plain_cell_join(
            *sides, f"{planar.boxes_intersect(A, B)} AND ({condition})", keys
        )
    )


def prepare_join_side(
    segments: DataFrame, prefix: str, keys: Sequence[str] = ()
) -> SpatialJoinSide:
    """Put each segment's endpoints in ascending order and prefix all columns except ``keys``.

    The ordering ensures that a segment and its reverse produce identical intersections.
    """
    return SpatialJoinSide(
        with_prefix(ascending(segments), prefix, keys), AscendingSegment.named(prefix)
    )


def compute_intersection_points(pairs: DataFrame, on_grid: bool = False) -> DataFrame:
    """Compute the intersection points of candidate pairs of ``a_`` and ``b_`` segments.

    Set ``on_grid`` for integer coordinates, whose cross products need no error compensation.
    """
    starts = Segment(A.x1, A.y1, B.x1, B.y1)
    ends = Segment(A.x2, A.y2, B.x2, B.y2)
    # Orientation of each endpoint relative to the other segment.
    orientations = {
        "_b1": (A, starts),
        "_b2": (A, ends),
        "_a1": (starts, B),
        "_a2": (ends, B),
    }
    has_overlap = " OR ".join(
        f"greatest({A.low(axis)}, {B.low(axis)}) < least({A.high(axis)}, {B.high(axis)})"
        for axis in "xy"
    )
    exact_exprs = (
        f"double({planar.exact_cross_product(*pair)}) AS {name}"
        for name, pair in orientations.items()
    )
    oriented = (
        pairs.selectExpr("*", *exact_exprs)
        if on_grid
        else with_cross_products(pairs, **orientations)
    )
    classified = oriented.selectExpr(
        "*",
        "_b1 * _b2 < 0 AND _a1 * _a2 < 0 AS _crosses",
        f"_b1 = 0 AND _b2 = 0 AND ({has_overlap}) AS _runs_along",
    )

    def build_point_struct(x: str, y: str) -> str:
        return f"named_struct('x', {x}, 'y', {y}, 'crosses', _crosses, 'runs_along', _runs_along)"

    def interpolate_crossing(axis: str, start: str, delta: str) -> str:
        coordinate = f"{start} + rint({delta} * _b1 / (_b1 - _b2) / {_ROUNDING_EPSILON}D) * {_ROUNDING_EPSILON}D"
        return f"least(greatest({coordinate}, {A.low(axis)}), {A.high(axis)})"

    touch_points = ", ".join(
        f"IF({orientation} = 0 AND {planar.in_box(x, y, other)}, {build_point_struct(x, y)}, NULL)"
        for orientation, (x, y), other in (
            ("_b1", B[:2], A),
            ("_b2", B[2:], A),
            ("_a1", A[:2], B),
            ("_a2", A[2:], B),
        )
    )
    crossing_point = build_point_struct(
        interpolate_crossing("x", B.x1, B.dx), interpolate_crossing("y", B.y1, B.dy)
    )
    points_expr = f"""CASE WHEN _crosses THEN array({crossing_point})
        WHEN _b1 = 0 OR _b2 = 0 OR _a1 = 0 OR _a2 = 0 THEN array({touch_points}) END"""
    temp_cols = [*orientations, "_crosses", "_runs_along"]
    return classified.selectExpr(
        star_except(*temp_cols), f"inline({points_expr})"
    ).filter("x IS NOT NULL")


def with_cross_products(
    rows: DataFrame, **products: tuple[Segment, Segment]
) -> DataFrame:
    """Add cross products of segment direction vectors, with the correct sign even near zero."""
    factors: dict[str, str] = {}
    for pair in products.values():
        for segment in pair:
            for delta in (segment.dx, segment.dy):
                factors.setdefault(delta, f"_factor{len(factors)}")

    def build_error_term(a: str, b: str) -> str:
        return planar.product_error(a, f"{a}_half", b, f"{b}_half")

    def build_cross_product(u: Segment, v: Segment) -> str:
        ux, uy, vx, vy = (factors[delta] for delta in (u.dx, u.dy, v.dx, v.dy))
        return f"({ux} * {vy} - {uy} * {vx}) + ({build_error_term(ux, vy)} - {build_error_term(uy, vx)})"

    factor_cols = list(factors.values())
    return (
        rows.selectExpr("*", *(f"{expr} AS {name}" for expr, name in factors.items()))
        .selectExpr(
            "*",
            *(f"{planar.veltkamp_high(name)} AS {name}_half" for name in factor_cols),
        )
        .selectExpr(
            star_except(*factor_cols, *(f"{name}_half" for name in factor_cols)),
            *(
                f"{build_cross_product(*pair)} AS {name}"
                for name, pair in products.items()
            ),
        )
    )


def split_segments(
    segments: DataFrame, split_points: DataFrame, endpoints: Segment = Segment.named()
) -> DataFrame:
    """Split ascending segments at points on them, given as the segment's columns plus ``x, y``.

    Each subsegment keeps its parent's columns and runs from ``piece_x1, piece_y1`` to
    ``piece_x2, piece_y2``. ``endpoints`` expresses the segment in the units of ``split_points``.
    """
    vertices = segments.selectExpr(
        "*", f"{endpoints.x1} AS x", f"{endpoints.y1} AS y"
    ).unionByName(split_points)
    window = f"OVER (PARTITION BY {', '.join(segments.columns)} ORDER BY x, IF(y2 < y1, -y, y))"
    subsegment = Segment(
        "x",
        "y",
        f"coalesce(lead(x) {window}, {endpoints.x2})",
        f"coalesce(lead(y) {window}, {endpoints.y2})",
    )
    return vertices.selectExpr(
        star_except("x", "y"), *subsegment.columns("piece_")
    ).filter("piece_x1 != piece_x2 OR piece_y1 != piece_y2")
