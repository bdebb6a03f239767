"""Point-in-polygon joins using ray casting and the even-odd rule.

A point is joined only to the ring segments in its own grid cell, regardless of polygon size.
This is sufficient for an eastward ray, because crossings with segments east of the point's
grid column cancel in pairs along the ring, except where the ring enters or leaves that
region. Of the segments that do so, those in the cell are tested, those below it contribute
nothing, and those above it contribute one crossing each. That last count is constant across
the cell, so its parity is precomputed for each grid column. Long runs of cells with odd
parity are indexed as coarser blocks, so the cost scales with a polygon's perimeter rather
than its area.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mapseam.frames import star_except, aggregate_by
from mapseam.functions import planar
from mapseam.functions.planar import Segment
from mapseam.operators import grid
from mapseam.operators.contacts import with_cross_products
from mapseam.operators.shapes import explode_segments
from mapseam.operators.skew import balanced_join, lookup_join
from mapseam.sources.scratch import stage_measured

POLYGON_CELL_SIZE = 64.0
# A run of cells is indexed as at most roughly 2 ** _BLOCK_BITS blocks.
_BLOCK_BITS = 4
_EDGE = Segment.named()


def points_in_rings(
    points: DataFrame,
    rings: DataFrame,
    on: Sequence[str] = (),
    computed: str = "false",
    cell_size: float = POLYGON_CELL_SIZE,
) -> DataFrame:
    """Join each distinct point row to the polygons that contain it, adding ``on_boundary``.

    ``rings`` holds the segments of closed rings; its other columns identify the polygon.
    ``on`` lists additional equi-join keys. Points matching the ``computed`` predicate count
    as on the boundary if they are within their own rounding error of a ring.
    """
    blocks, shifts = stage_measured(
        build_ring_blocks(rings, cell_size), "collect_set(_shift)"
    )
    return points_in_blocks(points, blocks, shifts, on, computed, cell_size)


def assign_point_cells(
    points: DataFrame, shifts: Sequence[int], cell_size: float
) -> DataFrame:
    """Explode points by ``_shift`` and add the ``cell`` join key used by ``build_ring_blocks``."""
    exploded = points.selectExpr(
        "*",
        f"floor(y / {cell_size}D) AS _row",
        f"explode(array({', '.join(map(str, shifts or [0]))})) AS _shift",
    )
    block_key = grid.cell_key(f"floor(x / {cell_size}D)", "shiftright(_row, _shift)")
    return exploded.selectExpr("*", f"{block_key} AS cell")


def points_in_blocks(
    points: DataFrame,
    blocks: DataFrame,
    shifts: Sequence[int],
    on: Sequence[str] = (),
    computed: str = "false",
    cell_size: float = POLYGON_CELL_SIZE,
) -> DataFrame:
    """Like ``points_in_rings``, given the output of ``build_ring_blocks`` and its distinct shifts."""
    polygon_cols = blocks.drop(
        *_EDGE, "cell", "_shift", "_first", "_last", "_upper"
    ).columns
    point_cells = assign_point_cells(points, shifts, cell_size)
    pairs = balanced_join(point_cells, blocks, ["cell", "_shift", *on])
    pairs = pairs.filter("_row BETWEEN _first AND _last")
    oriented = with_cross_products(pairs, _side=(_EDGE, Segment("x1", "y1", "x", "y")))
    tolerance = (
        f"IF({computed}, {planar.rounding_tolerance('x', 'y')} * {_EDGE.length}, 0D)"
    )
    crosses_ray = "((y1 > y) != (y2 > y) AND (_side > 0) = (y2 > y1))"
    northeast_endpoint_count = " + ".join(
        f"int(floor(x{endpoint} / {cell_size}D) > floor(x / {cell_size}D) AND y{endpoint} > y)"
        for endpoint in (1, 2)
    )
    return (
        aggregate_by(
            oriented,
            list(dict.fromkeys([*points.columns, *polygon_cols])),
            f"bool_or(abs(_side) <= {tolerance} AND {planar.in_box('x', 'y', _EDGE)}) AS on_boundary",
            f"sum(int({crosses_ray}) + {northeast_endpoint_count} + int((_row < _upper) IS true)) AS _hits",
        )
        .filter("on_boundary OR _hits & 1 = 1")
        .drop("_hits")
    )


def explode_ring_segments(polygons: DataFrame, prefix: str) -> DataFrame:
    """Explode a polygon layer into ring segments labelled ``<prefix>_id`` and ``<prefix>_part``."""
    return explode_segments(polygons.select("identificador", "geometria")).selectExpr(
        f"identificador AS {prefix}_id", f"part AS {prefix}_part", *_EDGE
    )


def find_containing_masks(points: DataFrame, masks: DataFrame) -> DataFrame:
    """Return ``x, y, computed, mask_id`` for each distinct point and each mask that contains it."""
    distinct_points = points.select("x", "y", "computed").distinct()
    matches = points_in_rings(
        distinct_points, explode_ring_segments(masks, "mask"), computed="computed"
    )
    return matches.select("x", "y", "computed", "mask_id").distinct()


def exclude_masked_points(points: DataFrame, masks: DataFrame) -> DataFrame:
    """Drop points that are inside or on the boundary of any polygon in ``masks``."""
    join_keys = ["x", "y", "computed"]
    masked_points = find_containing_masks(points, masks).select(*join_keys).distinct()
    return lookup_join(points, masked_points, join_keys, "left_anti")


def build_ring_blocks(
    rings: DataFrame, cell_size: float = POLYGON_CELL_SIZE
) -> DataFrame:
    """Index each segment by the cells it affects in each grid column, ``_first`` to ``_last``.

    Segments that cross a column's eastern boundary are paired from the bottom up. The lower
    segment of each pair is also assigned to the cells below the ``_upper`` one, to contribute
    that segment's crossing. Each row's ``cell`` is a block of ``2 ** _shift`` cells in the column.
    """
    polygon_cols = [name for name in rings.columns if name not in _EDGE]
    size_literal = f"{cell_size}D"
    min_row, max_row = grid.row_range(_EDGE, "_column", size_literal)
    column_range = ", ".join(grid.column_range(_EDGE, size_literal))
    west, east = (
        f"floor({x} / {size_literal})" for x in (_EDGE.low("x"), _EDGE.high("x"))
    )
    window = f"OVER (PARTITION BY {', '.join(polygon_cols)}, _column, _leaves ORDER BY _lowest)"
    is_pair_start = f"_leaves AND row_number() {window} & 1 = 1"
    shift_expr = f"{_BLOCK_BITS} * int(log2(_upper - _highest) / {_BLOCK_BITS})"
    segment_range = "_lowest, _highest, 0"
    gap_range = f"_highest + 1, _upper - 1, {shift_expr}"
    block_range = "shiftright(_first, _shift), shiftright(_last, _shift)"
    return (
        rings.selectExpr("*", f"explode(sequence({column_range})) AS _column")
        .selectExpr(
            "*",
            f"{min_row} AS _lowest",
            f"{max_row} AS _highest",
            f"{west} <= _column AND {east} > _column AS _leaves",
        )
        .selectExpr("*", f"IF({is_pair_start}, lead(_lowest) {window}, NULL) AS _upper")
        .selectExpr(
            "*", f"stack(2, {segment_range}, {gap_range}) AS (_first, _last, _shift)"
        )
        .filter("_first <= _last")
        .selectExpr("*", f"explode(sequence({block_range})) AS _block")
        .selectExpr(
            star_except("_column", "_block", "_lowest", "_highest", "_leaves"),
            f"{grid.cell_key('_column', '_block')} AS cell",
        )
    )
