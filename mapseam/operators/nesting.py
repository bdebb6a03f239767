"""Find the innermost ring containing each point without enumerating all enclosing rings.

Each grid cell indexes the rings that touch or cover it in ascending size order. In each of its
cells, a point is tested against a band of the next few rings larger than its own size, stopping
at the first that contains it. Only unresolved points continue to the next band, which is four
times as wide. Rings may cross each other.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from mapseam.frames import star_except, aggregate_by, union_all
from mapseam.operators.containment import (
    POLYGON_CELL_SIZE,
    points_in_blocks,
    assign_point_cells,
    build_ring_blocks,
)
from mapseam.operators.relational import with_row_id
from mapseam.operators.skew import balanced_join
from mapseam.sources.scratch import stage, stage_measured

FIRST_BAND, _GROWTH = 4, 4
_CELL_KEYS = ["cell", "_shift"]


def innermost_rings(
    points: DataFrame, rings: DataFrame, cell_size: float = POLYGON_CELL_SIZE
) -> DataFrame:
    """Find the smallest ring that strictly contains each distinct point and exceeds its ``size``.

    ``rings`` holds segments with a ``ring`` struct, used as the sort key, whose first field is
    ``size``. Returns ``x, y, size, ring``, omitting points with no matching ring.
    """
    point_cols = ["x", "y", "size"]
    blocks, shifts = stage_measured(
        build_ring_blocks(rings, cell_size), "collect_set(_shift)"
    )
    ring_index = blocks.select(*_CELL_KEYS, "ring.size", "ring").distinct()
    query_points = assign_point_cells(
        points.select(*point_cols).distinct(), shifts, cell_size
    ).drop("_row")
    # Points do not increment the row ID, so each gets the ID of the first larger ring in its cell.
    combined = ring_index.unionByName(query_points, allowMissingColumns=True)
    combined = combined.selectExpr("*", "ring IS NULL AS asks")
    combined = with_row_id(
        combined, [*_CELL_KEYS, "size", "asks", "ring"], "entry", "int(NOT asks)"
    )
    ring_index = combined.filter("NOT asks").select(*_CELL_KEYS, "entry", "ring")
    pending = combined.filter("asks").selectExpr(
        *point_cols, *_CELL_KEYS, "entry AS next", "ring AS best"
    )
    matches = []
    for width in (FIRST_BAND * _GROWTH**n for n in count()):
        band_expr = f"explode(sequence(next DIV {width}, (next + {width - 1}) DIV {width})) AS band"
        sides = pending.selectExpr("*", band_expr), ring_index.selectExpr(
            "*", f"entry DIV {width} AS band"
        )
        in_band = (
            f"entry - next BETWEEN 0 AND {width - 1} AND (best IS NULL OR ring < best)"
        )
        candidates = stage(balanced_join(*sides, [*_CELL_KEYS, "band"]).filter(in_band))
        pairs = candidates.select(*point_cols, "ring").distinct()
        contained = points_in_blocks(
            pairs, blocks, shifts, ["ring"], cell_size=cell_size
        )
        matches.append(
            stage(
                aggregate_by(
                    contained.filter("NOT on_boundary"), point_cols, "min(ring) AS hit"
                )
            )
        )
        last_in_band = candidates.filter(f"entry = next + {width - 1}").join(
            matches[-1], point_cols, "left"
        )
        last_in_band = last_in_band.selectExpr(
            star_except("best"), "least(best, hit) AS best"
        )
        unresolved = last_in_band.filter("best IS NULL OR ring < best")
        next_pending = unresolved.selectExpr(
            *point_cols, *_CELL_KEYS, "entry + 1 AS next", "best"
        )
        pending, pending_count = stage_measured(next_pending)
        if not pending_count:
            return aggregate_by(union_all(matches), point_cols, "min(hit) AS ring")
