"""Bounding box joins on a hierarchical grid, supporting boxes of widely varying sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mapseam.frames import star_except, union_all, with_prefix
from mapseam.operators.skew import balanced_join

BOX_CELL_SIZE = 128.0
# Each grid level is 2 ** _GRID_LEVEL_BITS times coarser than the one below. A box is
# assigned to the finest level on which it spans no more than that many cells.
_GRID_LEVEL_BITS = 4
_CELL_KEYS = ["_column", "_row", "_size", "_host"]
_OVERLAP_CONDITION = " AND ".join(
    f"a_{axis}min <= b_{axis}max AND b_{axis}min <= a_{axis}max"
    f" AND floor(greatest(a_{axis}min, b_{axis}min) / _size) = {index_col}"
    for axis, index_col in (("x", "_column"), ("y", "_row"))
)


def bbox_join(
    left: DataFrame, right: DataFrame, cell_size: float = BOX_CELL_SIZE
) -> DataFrame:
    """Join rows whose bounding boxes ``xmin, ymin, xmax, ymax`` overlap or touch.

    Columns are prefixed ``a_`` and ``b_``. Each pair is matched exactly once: on the grid level
    of its larger box (the host), in the cell containing the lower-left corner of the overlap.
    """
    level_expr = f"{_level(cell_size)} AS _level"
    sides = {
        "a": left.selectExpr("*", level_expr),
        "b": right.selectExpr("*", level_expr),
    }
    used_levels = union_all(
        df.selectExpr(f"'{side}' AS side", "_level") for side, df in sides.items()
    )
    host_levels = used_levels.distinct().collect() or [("a", 0)]
    left_cells, right_cells = (
        _explode_box_cells(df, side, host_levels, cell_size)
        for side, df in sides.items()
    )
    return (
        balanced_join(left_cells, right_cells, _CELL_KEYS)
        .filter(_OVERLAP_CONDITION)
        .drop(*_CELL_KEYS)
    )


def _level(cell_size: float) -> str:
    span_in_cells = f"greatest(xmax - xmin, ymax - ymin, {cell_size}D) / {cell_size}D"
    return f"int(log2({span_in_cells}) / {_GRID_LEVEL_BITS})"


def _explode_box_cells(
    boxes: DataFrame,
    side: str,
    host_levels: Sequence[tuple[str, int]],
    cell_size: float,
) -> DataFrame:
    """Explode each box into cells on its own grid level and on the other side's coarser levels."""
    grid_structs = ", ".join(
        f"struct('{host}', {level}, {cell_size * 2 ** (_GRID_LEVEL_BITS * level)}D)"
        for host, level in host_levels
    )
    probe_condition = "_level <= _host_level" if side == "a" else "_level < _host_level"
    cells = (
        boxes.selectExpr(
            "*", f"inline(array({grid_structs})) AS (_host, _host_level, _size)"
        )
        .filter(f"IF(_host = '{side}', _level = _host_level, {probe_condition})")
        .selectExpr(
            star_except("_level", "_host_level"),
            "explode(sequence(floor(xmin / _size), floor(xmax / _size))) AS _column",
        )
        .selectExpr(
            "*", "explode(sequence(floor(ymin / _size), floor(ymax / _size))) AS _row"
        )
    )
    return with_prefix(cells, f"{side}_", keep=["_column", "_row", "_size", "_host"])
