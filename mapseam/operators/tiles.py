"""Co-locate the segments of each grid cell without shuffling individual segments.

Paths are shuffled to square tiles of cells as runs of raw coordinates, so each vertex is sent
roughly once rather than once per adjacent segment and cell. Each tile's task explodes the runs
into segments, so windows partitioned by ``tile, cell`` need no further shuffle. A tile with a
skewed cell could overload a single task, so it is handled by the joins in ``grid`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mapseam.frames import star_except
from mapseam.functions import geometry as geo
from mapseam.functions.planar import Segment
from mapseam.operators import grid
from mapseam.sources.scratch import BucketSpec

# Approximate upper bound on the rows a task sorts per input vertex.
ROWS_PER_VERTEX = 4
# Window over the ``cell_segments`` rows of a single cell.
CELL_WINDOW = "OVER (PARTITION BY cell, tile)"
# Each tile is 2 ** 5 cells wide.
_TILE_BITS = 5
_SEGMENTS_PER_RUN = 16
_SEGMENT = Segment.named()


def cell_segments(
    paths: DataFrame,
    vertex_count: int,
    skewed_cells: DataFrame,
    cell_size: float,
    with_endpoints: bool = False,
) -> DataFrame:
    """Explode each ``path`` into segments ``pos, x1, y1, x2, y2``, per ``tile, cell`` crossed.

    Tiles containing any of the ``skewed_cells`` are excluded. ``vertex_count``, the total across
    all paths, only determines the number of tasks. ``with_endpoints`` adds an ``ends`` column
    holding both endpoints as 3D vertices.
    """
    extra_cols = paths.drop("path").columns
    runs = _runs_by_tile(
        paths, cell_size * 2**_TILE_BITS, "xyz" if with_endpoints else "xy"
    )
    runs = runs.join(_get_skewed_tiles(skewed_cells), "tile", "left_anti")
    partitioned = BucketSpec.sized(
        paths.sparkSession, "tile", ROWS_PER_VERTEX * vertex_count
    ).deal(runs)
    segment = Segment(
        *(f"coalesce(_{a}[_n + {end}], double('NaN'))" for end in (0, 1) for a in "xy")
    )
    if with_endpoints:
        start = geo.vertex(*segment[:2], "_z[_n]")
        stop = geo.vertex(*segment[2:], "_z[_n + 1]")
        extra_cols.append(f"array({start}, {stop}) AS ends")

    def explode_in_tile(tile_index: str, low: str, high: str) -> str:
        low = f"greatest({low}, shiftleft({tile_index}, {_TILE_BITS}))"
        high = f"least({high}, shiftleft({tile_index} + 1, {_TILE_BITS}) - 1)"
        return f"explode(IF({low} <= {high}, sequence({low}, {high}), NULL))"

    size, (column, row) = f"{cell_size}D", grid.cell_indexes("tile")
    return (
        partitioned.selectExpr("*", "explode(sequence(0, size(_x) - 2)) AS _n")
        .selectExpr(*extra_cols, "tile", "_first + _n AS pos", *segment.columns())
        .selectExpr(
            "*",
            f"{explode_in_tile(column, *grid.column_range(_SEGMENT, size))} AS _column",
        )
        .selectExpr(
            "*",
            f"{explode_in_tile(row, *grid.row_range(_SEGMENT, '_column', size))} AS _row",
        )
        .selectExpr(
            star_except("_column", "_row"),
            f"{grid.cell_key('_column', '_row')} AS cell",
        )
    )


def restrict_to_skewed_tiles(
    cover: grid.CellCover, skewed_cells: DataFrame
) -> grid.CellCover:
    """Filter the cover's unskewed (``quiet``) cells to the tiles that ``cell_segments`` excludes."""
    tiled = cover.quiet.selectExpr("*", f"{_tile_key('cell')} AS tile")
    return cover._replace(
        quiet=tiled.join(_get_skewed_tiles(skewed_cells), "tile", "left_semi").drop(
            "tile"
        )
    )


def _tile_key(cell: str) -> str:
    return grid.cell_key(
        *(f"shiftright({n}, {_TILE_BITS})" for n in grid.cell_indexes(cell))
    )


def _get_skewed_tiles(skewed_cells: DataFrame) -> DataFrame:
    return skewed_cells.selectExpr(f"{_tile_key('cell')} AS tile")


def _runs_by_tile(paths: DataFrame, tile_size: float, axes: str) -> DataFrame:
    """Split paths into coordinate runs, with one row per ``tile`` that a run may intersect.

    ``_x, _y`` hold the coordinates starting at vertex index ``_first``. A run wider than a tile
    is split into single segments, so its cost is proportional to its length.
    """
    extra_cols = paths.drop("path").columns
    size = f"{tile_size}D"
    bbox = Segment(
        *(f"array_{bound}(_{axis})" for bound in ("min", "max") for axis in "xy")
    )
    first_segment = Segment(*(f"_{axis}[{end}]" for end in (0, 1) for axis in "xy"))
    runs = paths.filter("size(path) > 1").selectExpr(
        *extra_cols, "0 AS _first", *(f"path.{axis} AS _{axis}" for axis in axes)
    )
    is_wide = f"greatest({bbox.dx}, {bbox.dy}) > {size}"
    for step in (_SEGMENTS_PER_RUN, f"IF({is_wide}, 1, {_SEGMENTS_PER_RUN})"):
        slices = (f"slice(_{axis}, _n + 1, _step + 1) AS _{axis}" for axis in axes)
        runs = (
            runs.selectExpr("*", f"{step} AS _step")
            .selectExpr("*", "explode(sequence(0, size(_x) - 2, _step)) AS _n")
            .selectExpr(*extra_cols, "_first + _n AS _first", *slices)
        )
    extent = Segment(
        *(f"IF(size(_x) = 2, {a}, {b})" for a, b in zip(first_segment, bbox))
    )
    segment_rows = grid.row_range(_SEGMENT, "_column", size)
    bbox_rows = grid.column_range(Segment("y1", "x1", "y2", "x2"), size)
    column_bounds = ", ".join(grid.column_range(_SEGMENT, size))
    row_bounds = ", ".join(
        f"IF(size(_x) = 2, {a}, {b})" for a, b in zip(segment_rows, bbox_rows)
    )
    return (
        runs.selectExpr("*", *extent.columns())
        .selectExpr("*", f"explode(sequence({column_bounds})) AS _column")
        .selectExpr("*", f"explode(sequence({row_bounds})) AS _row")
        .selectExpr(*runs.columns, f"{grid.cell_key('_column', '_row')} AS tile")
    )
