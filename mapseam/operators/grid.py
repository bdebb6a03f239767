"""Spatial joins as equi-joins on square grid cells.

A segment is assigned only to the cells it passes through, so the cost of a long diagonal
scales with its length rather than its bounding box. Before a join, both sides are sampled
to detect skewed cells. Cells skewed by dense, small geometries are subdivided. Where no
finer grid would help, as with duplicate geometries or a shared vertex, the join is salted.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mapseam.frames import star_except, with_prefix
from mapseam.functions import geometry as geo
from mapseam.functions.planar import Segment, boxes_intersect
from mapseam.operators.skew import balanced_join, find_skewed_keys, sample_for_skew
from mapseam.sources.scratch import union_rare_branch, stage

# In metres; about twice the typical segment length in topographic data.
CELL_SIZE = 32.0
# A region block is 2 ** 3 cells wide.
_BLOCK_BITS = 3
# Corridor cells are 2 ** 6 times narrower than default cells.
_FINE_BITS = 6
_FINE_SIZE = CELL_SIZE / 2**_FINE_BITS
_SPINE = Segment.named("spine_")
# Whole features are matched to a region on coarser grids of 2 ** 4, 2 ** 6, ... cells.
_ZONE_BITS = range(4, 34, 2)
# Maximum subdivisions per axis; any remaining skew is handled by salting.
_FINEST_DIVISION = 256
# Padding for every cover, as a fraction of the cell size. Well above any rounding error.
_SAFETY_MARGIN = 1e-6


class Region(NamedTuple):
    """A spatial filter, stored as a table of blocks of default-size grid cells.

    The table is staged, so Spark knows its size. If it is small it is broadcast, and
    rows of a large layer that fall outside the region are filtered out during the scan.
    """

    blocks: DataFrame
    # For each coarser grid, the cells where a bounding box of that size can start and
    # still intersect the region.
    zones: DataFrame

    @classmethod
    def around(cls, segments: DataFrame, reach: float = 0.0) -> Region:
        """Build a region covering everything within distance ``reach`` of the segments."""
        return cls.of_cells(
            _explode_shape_cells(SpatialJoinSide(segments, reach=reach), CELL_SIZE),
            "_column",
            "_row",
        )

    @classmethod
    def of_cells(cls, df: DataFrame, column: str, row: str) -> Region:
        """Build a region from the blocks containing the cells at the given grid indexes."""
        corners = df.selectExpr(
            *(f"({index}) & {-(1 << _BLOCK_BITS)}" for index in (column, row))
        )
        key_structs = [
            f"struct({_BLOCK_BITS}, {_square('x', 'y', _BLOCK_BITS)})",
            *(
                f"struct({bits}, {_square('x', 'y', bits)} - {offset}L)"
                for bits in _ZONE_BITS
                for offset in (0, 1, 2**32, 2**32 + 1)
            ),
        ]
        inline_expr = f"inline(array({', '.join(key_structs)})) AS (_bits, _square)"
        table = stage(
            corners.toDF("x", "y").distinct().selectExpr(inline_expr).distinct()
        )
        return cls(
            table.filter(f"_bits = {_BLOCK_BITS}"),
            table.filter(f"_bits > {_BLOCK_BITS}"),
        )

    def features(self, layer: DataFrame) -> DataFrame:
        """Keep rows whose bounding box may intersect the region, without exploding geometries."""
        # The margin allows for any tolerance or rounding error.
        west, south = (f"floor((_box.{axis}min - 1) / {CELL_SIZE}D)" for axis in "xy")
        extent_in_cells = f"(greatest(_box.xmax - _box.xmin, _box.ymax - _box.ymin) + 2) / {CELL_SIZE}D"
        bits = f"int(greatest(2 * ceil(log2({extent_in_cells}) / 2), {_ZONE_BITS[0]}))"
        # A generator expression stops Spark from recomputing the bounding box for each reference.
        bbox_expr = (
            f"explode(array(struct({', '.join(geo.bounds('geometria'))}))) AS _box"
        )
        return (
            layer.selectExpr("*", bbox_expr)
            .selectExpr("*", f"{bits} AS _bits")
            .selectExpr("*", f"{_square(west, south, '_bits')} AS _square")
            .join(self.zones, ["_square", "_bits"], "left_semi")
            .drop("_box", "_bits", "_square")
        )

    def boxes(self) -> DataFrame:
        """Return ``xmin, ymin, xmax, ymax`` for each block, padded by one metre."""
        size = CELL_SIZE * 2**_BLOCK_BITS
        indexes = list(zip("xy", cell_indexes("_square")))
        return self.blocks.selectExpr(
            *(f"{index} * {size}D - 1 AS {axis}min" for axis, index in indexes),
            *(f"({index} + 1) * {size}D + 1 AS {axis}max" for axis, index in indexes),
        )

    def points(self, points: DataFrame) -> DataFrame:
        """Keep the points inside the region."""
        return self.keep(points, f"floor(x / {CELL_SIZE}D)", f"floor(y / {CELL_SIZE}D)")

    def keep(self, df: DataFrame, column: str, row: str) -> DataFrame:
        """Keep rows whose cell, given by its grid indexes, is inside the region."""
        with_block_key = df.selectExpr(
            "*", f"{_square(column, row, _BLOCK_BITS)} AS _square"
        )
        return with_block_key.join(self.blocks, "_square", "left_semi").drop("_square")


class Corridor(NamedTuple):
    """A buffer of fine grid cells around a set of segments, with its enclosing region.

    There are too many fine cells to materialise. Instead, two tables are staged: ``spine``, with
    a row per segment and default-size ``cell`` within ``reach``, and the distinct ``cells``,
    which is broadcast if small.
    """

    spine: DataFrame
    cells: DataFrame
    reach: float
    region: Region

    @classmethod
    def along(cls, segments: DataFrame, reach: float) -> Corridor:
        """Build a corridor covering everything within distance ``reach`` of the segments."""
        segment_cells = explode_cells(segments, reach=reach).selectExpr(
            "cell", *Segment.named().columns("spine_")
        )
        spine = stage(segment_cells.distinct())
        cells = stage(spine.select("cell").distinct())
        return cls(
            spine.hint("merge"),
            cells,
            reach,
            Region.of_cells(cells, *cell_indexes("cell")),
        )

    def segments(self, segments: DataFrame, reach: float) -> DataFrame:
        """Return distinct segments within ``reach`` of the corridor, with some false positives."""
        is_nearby = boxes_intersect(
            Segment.named(), _SPINE, self.reach + reach + 2 * _FINE_SIZE
        )
        candidates = explode_cells(segments, reach=reach).join(
            self.cells, "cell", "left_semi"
        )
        return self._beside_spine(candidates, is_nearby).distinct()

    def points(self, points: DataFrame) -> DataFrame:
        """Keep the points inside the corridor."""
        size = f"{_FINE_SIZE}D"
        column, row = (f"floor({axis} / {size})" for axis in "xy")
        column_bounds = " AND ".join(column_range(_SPINE, size, self.reach))
        row_bounds = " AND ".join(row_range(_SPINE, column, size, self.reach))
        with_cell = points.selectExpr("*", f"{cell_of('x', 'y')} AS cell")
        return self._beside_spine(
            with_cell,
            f"{column} BETWEEN {column_bounds} AND {row} BETWEEN {row_bounds}",
        )

    def _beside_spine(self, df: DataFrame, condition: str) -> DataFrame:
        spine = self.spine.withColumnRenamed("cell", "spine_cell")
        matched = df.join(
            spine, expr(f"cell = spine_cell AND {condition}"), "left_semi"
        )
        return matched.drop("cell")


class SpatialJoinSide(NamedTuple):
    """One side of a spatial join: rows, segment or point columns, search distance and region."""

    rows: DataFrame
    segment: Segment = Segment.named()
    reach: float = 0.0
    within: Region | None = None

    @property
    def has_one_cell(self) -> bool:
        return self.segment.is_point and not self.reach

    @property
    def extent(self) -> str:
        return f"greatest(abs({self.segment.dx}), abs({self.segment.dy}))"


class CellCover(NamedTuple):
    """A join side exploded by ``cell`` into unskewed (``quiet``) and skewed (``crowded``) rows."""

    shapes: SpatialJoinSide
    cell_size: float
    quiet: DataFrame
    crowded: DataFrame


def cell_join(
    left: SpatialJoinSide,
    right: SpatialJoinSide,
    condition: str,
    on: Sequence[str] = (),
    cell_size: float = CELL_SIZE,
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Join rows that share a cell, match on the ``on`` columns and satisfy ``condition``.

    Every pair within the search distance appears: exactly once if one side is points with
    zero ``reach``, and otherwise once per shared cell. Pass ``crowded`` to reuse a
    precomputed ``find_skewed_cells`` result.
    """
    crowded = (
        find_skewed_cells([left, right], cell_size) if crowded is None else crowded
    )
    join_args = *split_covers_by_skew([left, right], crowded, cell_size), condition, on
    return union_rare_branch(
        join_unskewed_cells(*join_args), crowded, lambda: join_skewed_cells(*join_args)
    )


def split_covers_by_skew(
    sides: Sequence[SpatialJoinSide], crowded: DataFrame, cell_size: float
) -> list[CellCover]:
    """Build each side's cell cover, split by the ``find_skewed_cells`` result ``crowded``."""
    covers = (_explode_shape_cells(side, cell_size) for side in sides)
    return [
        CellCover(
            side,
            cell_size,
            df.join(crowded, "cell", "left_anti"),
            df.join(crowded, "cell"),
        )
        for side, df in zip(sides, covers)
    ]


def join_unskewed_cells(
    left: CellCover, right: CellCover, condition: str, on: Sequence[str] = ()
) -> DataFrame:
    """Compute ``cell_join`` for the unskewed cells."""
    return _merge_join(left.quiet, right.quiet, condition, on, "inner").drop("cell")


def self_join_unskewed_cells(cover: CellCover, condition: str) -> DataFrame:
    """Self-join a cover's unskewed cells with prefixes ``a_`` and ``b_``, keeping ``cell``."""
    left, right = (
        with_prefix(cover.quiet, prefix, ["cell", "_column", "_row"])
        for prefix in ("a_", "b_")
    )
    return _merge_join(left, right, condition, (), "inner")


def join_skewed_cells(
    left: CellCover, right: CellCover, condition: str, on: Sequence[str] = ()
) -> DataFrame:
    """Compute ``cell_join`` for the skewed cells, distributing the work across many tasks."""
    pairs = balanced_join(
        _subdivide_skewed_cells(left), _subdivide_skewed_cells(right), ["cell", *on]
    )
    return pairs.filter(condition).drop("cell")


def plain_cell_join(
    left: SpatialJoinSide,
    right: SpatialJoinSide,
    condition: str,
    on: Sequence[str] = (),
    how: str = "inner",
    cell_size: float = CELL_SIZE,
) -> DataFrame:
    """Compute ``cell_join`` without skew handling.

    Use this where skew cannot occur, such as when ``on`` identifies a single feature.
    The result keeps ``cell`` and is partitioned by it and the ``on`` columns.
    """
    return _merge_join(
        _explode_shape_cells(left, cell_size),
        _explode_shape_cells(right, cell_size),
        condition,
        on,
        how,
    )


def find_skewed_cells(
    sides: Sequence[SpatialJoinSide], cell_size: float = CELL_SIZE
) -> DataFrame:
    """Return each skewed ``cell`` with ``_ways``, its number of subdivisions per axis."""
    samples = [
        _explode_shape_cells(side._replace(rows=sample_for_skew(side.rows)), cell_size)
        for side in sides
    ]
    skew_stats = find_skewed_keys(samples, ["cell"], [side.extent for side in sides])
    return compute_cell_subdivisions(skew_stats, sides, cell_size)


def compute_cell_subdivisions(
    skew_stats: DataFrame, sides: Sequence[SpatialJoinSide], cell_size: float
) -> DataFrame:
    """Derive ``cell, _ways`` from ``find_skewed_keys`` output for the sides' covers and extents."""
    # Pick a power of two such that each subcell still fits a typical geometry from any side.
    min_size = max(cell_size / _FINEST_DIVISION, *(2 * side.reach for side in sides))
    typical_extent = (
        f"greatest({min_size}D, {', '.join(f'extent_{i}' for i in range(len(sides)))})"
    )
    subdivisions = f"shiftleft(1, int(greatest(floor(log2({cell_size}D / {typical_extent})), 0))) AS _ways"
    return skew_stats.selectExpr("cell", subdivisions)


def subdivide_with_bounds(cover: CellCover) -> DataFrame:
    """Subdivide a cover's skewed cells, adding each subcell's ``west, south`` and ``size``."""
    size = f"{cover.cell_size}D / _ways"
    corner = f"_subcolumn * {size} AS west", f"_subrow * {size} AS south"
    return _subdivide_skewed_cells(cover, *corner, f"{size} AS size")


def explode_cells(
    segments: DataFrame, cell_size: float = CELL_SIZE, reach: float = 0.0
) -> DataFrame:
    """Explode each segment into one row per ``cell`` it intersects or is within ``reach`` of."""
    return _explode_shape_cells(SpatialJoinSide(segments, reach=reach), cell_size).drop(
        "_column", "_row"
    )


def cell_key(column: str, row: str) -> str:
    """Return SQL for a cell's join key, unique for grids of up to 2 ** 32 cells per axis."""
    return f"(shiftleft({column}, 32) + {row})"


def cell_indexes(key: str) -> tuple[str, str]:
    """Return SQL that unpacks a ``cell_key`` into its column and row indexes."""
    return f"shiftright({key} + {2**31}, 32)", f"shiftright(shiftleft({key}, 32), 32)"


def cell_of(x: str, y: str, cell_size: float = CELL_SIZE) -> str:
    """Return SQL for the key of the cell containing a point."""
    return cell_key(f"floor({x} / {cell_size}D)", f"floor({y} / {cell_size}D)")


def column_range(segment: Segment, size: str, reach: float = 0.0) -> tuple[str, str]:
    """Return SQL for the first and last grid column within ``reach`` of a segment."""
    pad = _padding(size, reach)
    return (
        f"floor(({segment.low('x')} - {pad}) / {size})",
        f"floor(({segment.high('x')} + {pad}) / {size})",
    )


def row_range(
    segment: Segment, column: str, size: str, reach: float = 0.0
) -> tuple[str, str]:
    """Return SQL for the first and last row of a grid column within ``reach`` of a segment."""
    pad = _padding(size, reach)

    def interpolate_y(x: str, if_vertical: str) -> str:
        fraction = f"least(greatest(({x} - {segment.x1}) / {segment.dx}, 0D), 1D)"
        return f"IF({segment.dx} = 0, {if_vertical}, {segment.y1} + {fraction} * {segment.dy})"

    y_min = y_max = segment.y1
    if not segment.is_point:
        y_west = interpolate_y(f"{column} * {size} - {pad}", segment.y1)
        y_east = interpolate_y(f"({column} + 1) * {size} + {pad}", segment.y2)
        y_min = f"least({y_west}, {y_east})"
        y_max = f"greatest({y_west}, {y_east})"
    return f"floor(({y_min} - {pad}) / {size})", f"floor(({y_max} + {pad}) / {size})"


def _square(column: str, row: str, bits: int | str) -> str:
    return cell_key(f"shiftright({column}, {bits})", f"shiftright({row}, {bits})")


def _merge_join(
    left: DataFrame, right: DataFrame, condition: str, on: Sequence[str], how: str
) -> DataFrame:
    """Sort-merge join two covers. Unlike a broadcast join this can spill to disk, and Spark's
    size estimate for choosing a broadcast is far too low for exploded rows."""
    right_keys = {key: f"_right_{key}" for key in ("cell", *on)}
    keys_match = " AND ".join(
        f"{key} = {right_key}" for key, right_key in right_keys.items()
    )
    right = right.drop("_column", "_row").withColumnsRenamed(right_keys).hint("merge")
    pairs = left.drop("_column", "_row").join(
        right, expr(f"{keys_match} AND ({condition})"), how
    )
    return pairs.drop(*right_keys.values())


def _padding(size: str, reach: float) -> str:
    return f"({reach}D + {size} * {_SAFETY_MARGIN}D)"


def _explode_shape_cells(side: SpatialJoinSide, cell_size: float) -> DataFrame:
    df, segment, reach, region = side
    size = f"{cell_size}D"
    if side.has_one_cell:
        column = f"floor({segment.x1} / {size})"
        row = f"floor({segment.y1} / {size})"
    else:
        column = f"explode(sequence({', '.join(column_range(segment, size, reach))}))"
        row = f"explode(sequence({', '.join(row_range(segment, '_column', size, reach))}))"
    cells = df.selectExpr("*", f"{column} AS _column").selectExpr("*", f"{row} AS _row")
    if region:
        if cell_size != CELL_SIZE:
            raise ValueError("a join within a region must use the default cell size")
        cells = region.keep(cells, "_column", "_row")
    return cells.selectExpr("*", f"{cell_key('_column', '_row')} AS cell")


def _subdivide_skewed_cells(cover: CellCover, *extra_exprs: str) -> DataFrame:
    """Reassign a cover's skewed rows to a finer grid with ``_ways`` subdivisions per axis."""
    side, subdivisions = cover.shapes, "_ways"
    segment = side.segment
    reach = side.reach
    size = f"({cover.cell_size}D / {subdivisions})"

    def explode_clamped_range(parent: str, indexes: tuple[str, str]) -> str:
        first = f"{parent} * {subdivisions}"
        last = f"({parent} + 1) * {subdivisions} - 1"
        clamped = ", ".join(
            f"least(greatest({index}, {first}), {last})" for index in indexes
        )
        return f"explode(sequence({clamped}))"

    if side.has_one_cell:
        column = f"floor({segment.x1} / {size})"
        row = f"floor({segment.y1} / {size})"
    else:
        column = explode_clamped_range("_column", column_range(segment, size, reach))
        row = explode_clamped_range(
            "_row", row_range(segment, "_subcolumn", size, reach)
        )
    return (
        cover.crowded.selectExpr("*", f"{column} AS _subcolumn")
        .selectExpr("*", f"{row} AS _subrow")
        .selectExpr(
            star_except("cell", "_column", "_row", "_ways", "_subcolumn", "_subrow"),
            "xxhash64(cell, _subcolumn, _subrow) AS cell",
            *extra_exprs,
        )
    )
