"""Node grid-snapped linework: split it at every intersection into chains of a planar network.

Vertices are in integer grid steps. Intersections are computed with integer arithmetic and stored
in units of 1e-8 steps, so three lines through the same point produce the same node, which
doubles would not guarantee. The integer range supports segments of up to 2,000 km.

Segments within a grid cell are joined pairwise. Skewed cells use a sweep-line algorithm instead,
so any number of segments through the same point produce only one row each.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from mapseam.frames import star_except, aggregate_by, union_all
from mapseam.functions import geometry as geo
from mapseam.functions import planar, sweeps
from mapseam.functions.planar import Segment
from mapseam.functions.text import sql_string_list
from mapseam.model import MM_PER_METRE, TABLES, TableSpec
from mapseam.operators import grid, tiles
from mapseam.operators.contacts import (
    A,
    B,
    compute_intersection_points,
    find_segment_intersections,
)
from mapseam.operators.shapes import (
    ascending,
    explode_paths,
    explode_segments,
    path_segments,
)
from mapseam.operators.skew import find_skewed_keys, assign_block_pairs, sample_for_skew
from mapseam.sources.scratch import (
    BucketSpec,
    is_known_empty,
    measured,
    empty_like,
    union_rare_branch,
    stage,
    stage_rare_rows,
)

UNITS_PER_STEP = 10**8
# Tile size in metres, and the tile skew threshold as a multiple of the per-join-key capacity.
# Nodes in a tile are processed together unless its segment count exceeds the threshold.
_TILE_SIZE, _TILE_CAPACITIES = 2048, 64
# As multiples of the per-join-key capacity: the threshold at which a cell switches from a
# pairwise join to a sweep, and the approximate number of segments per sweep.
_PAIRED_CAPACITIES, _SWEPT_CAPACITIES = 1 / 8, 32
_SEGMENTS_PER_CHAIN = 64
_SEGMENT = Segment.named()
PARENT = Segment.named("parent_")
BEND_COLUMNS = ("bend_x", "bend_y")


@dataclass(frozen=True)
class Network:
    """A planar network of lines split into ``chains`` that intersect only at their endpoints.

    A chain runs from ``x1, y1`` to ``x2, y2``, in node units. Its interior vertices are stored
    in the ``bend_x, bend_y`` arrays in grid steps; ``with_points`` builds the full vertex list.
    ``angle1`` and ``angle2`` sort the chains anticlockwise around each endpoint. A chain has
    one row per line that covers it, always with the same orientation. In skewed cells it has
    one row per distinct ``parent_`` segment, which ``owners`` maps to its source lines.
    """

    chains: DataFrame
    owners: DataFrame
    units_per_metre: int
    # ``band, column, load`` for skewed tiles that are too large for a single task.
    busy_tiles: DataFrame

    @property
    def tile_size(self) -> int:
        return _TILE_SIZE * self.units_per_metre

    def tiled(self, nodes: DataFrame) -> DataFrame:
        """Add ``band`` and repartition nodes ``x, y`` by tile, co-locating most neighbours.

        Skewed tiles are subdivided into smaller squares according to their load.
        """
        size = self.tile_size
        subtile_size = f"{size} DIV coalesce(ceil(2 * sqrt(load)), 1)"
        return (
            nodes.selectExpr("*", *_tile_columns("x", "y", size))
            .join(self.busy_tiles, ["band", "column"], "left")
            .selectExpr(*nodes.columns, *_tile_columns("x", "y", f"({subtile_size})"))
            .repartition("band", "column")
            .drop("column")
        )

    def with_owners(self, chains: DataFrame) -> DataFrame:
        """Expand rows derived from ``self.chains`` to one row per source line."""
        unskewed_chains = chains.filter(f"{PARENT.x1} IS NULL")
        return union_rare_branch(
            unskewed_chains, self.owners, lambda: self.piled(chains)
        )

    def piled(self, chains: DataFrame) -> DataFrame:
        """Return the subset of ``with_owners`` that comes from paths in skewed cells."""
        return chains.drop(*self.owners.drop(*PARENT).columns).join(
            self.owners, list(PARENT)
        )

    def stretches(self, *owner_cols: str) -> DataFrame:
        """Return the segments of each chain, smaller endpoint first, with ``owner_cols``."""
        pairs = with_points(self.with_owners(self.chains)).selectExpr(
            *owner_cols, f"inline({geo.vertex_pairs('points')}) AS (start, stop)"
        )
        segment = Segment("start.x", "start.y", "stop.x", "stop.y")
        return ascending(pairs.selectExpr(*segment.columns(), *owner_cols))


def merge_linework(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Union line layers into ``layer, feature_id, geometria``, using the first layer's key type."""
    specs = {name: TABLES.get(name, TableSpec()) for name in layers}
    key_type = next(
        layer.schema[specs[name].key] for name, layer in layers.items()
    ).dataType
    return union_all(
        layer.selectExpr(
            f"{sql_string_list([name])} AS layer",
            f"CAST({specs[name].key} AS {key_type.simpleString()}) AS feature_id",
            f"{specs[name].geometry} AS geometria",
        )
        for name, layer in layers.items()
    )


def round_paths_to_grid(
    lines: DataFrame, steps_per_metre: int = MM_PER_METRE
) -> DataFrame:
    """Snap paths to integer grid steps, dropping repeated vertices and zero-length paths."""
    valid_paths = f"filter(array({geo.snap_path_to_grid('path', steps_per_metre)}), kept -> size(kept) > 1)"
    return explode_paths(lines).selectExpr(
        star_except("ring", "path"), f"explode({valid_paths}) AS path"
    )


def grid_segments(lines: DataFrame, steps_per_metre: int = MM_PER_METRE) -> DataFrame:
    """Return segments in integer grid steps with their ``part``, dropping zero-length ones."""
    rounded = Segment(
        *(f"{geo.to_grid_steps(name, steps_per_metre)} + 0D" for name in _SEGMENT)
    )
    return (
        explode_segments(lines)
        .selectExpr(
            *rounded.columns(), star_except(*_SEGMENT, "ring", "pos", "z1", "z2")
        )
        .filter("x1 != x2 OR y1 != y2")
    )


def in_node_units(steps: str) -> str:
    """Return SQL that converts a coordinate from integer grid steps to node units."""
    return f"bigint({steps}) * {UNITS_PER_STEP}"


def with_points(chains: DataFrame, endpoints: Segment = _SEGMENT) -> DataFrame:
    """Add each chain's ``points`` in node units. The column is too large to shuffle or stage."""
    first, last = (
        f"array(struct({x} AS x, {y} AS y))" for x, y in (endpoints[:2], endpoints[2:])
    )
    to_point = (
        f"(_x, _y) -> struct({in_node_units('_x')} AS x, {in_node_units('_y')} AS y)"
    )
    points = f"concat({first}, zip_with({', '.join(BEND_COLUMNS)}, {to_point}), {last}) AS points"
    return chains.selectExpr("*", points)


def node_lines(lines: DataFrame, steps_per_metre: int = MM_PER_METRE) -> Network:
    """Snap lines to a grid and split them at every crossing, touch and shared vertex.

    The columns other than ``geometria`` must uniquely identify each line.
    """
    cell_size = grid.CELL_SIZE * steps_per_metre
    stroke_id = "monotonically_increasing_id() AS stroke"
    # The network does not use z values, so drop them before staging or shuffling.
    path_2d = f"transform(path, v -> {geo.vertex('v.x', 'v.y')}) AS path"
    paths = round_paths_to_grid(lines, steps_per_metre).selectExpr(
        stroke_id, star_except("path"), path_2d
    )
    vertex_counts = lines.selectExpr(f"{geo.vertex_count('geometria')} AS n")
    _, num_vertices = measured(vertex_counts, "coalesce(sum(n), 0)")
    buckets = BucketSpec.sized(lines.sparkSession, "stroke", num_vertices)
    paths = buckets.scatter(paths)
    skewed_cells, skewed_tiles = _find_skewed_cells_and_tiles(
        path_segments(paths), cell_size
    )
    paths, owners = _deduplicate_skewed_paths(paths, skewed_cells, cell_size)
    nodes = buckets.deal(cut_points(paths, cell_size, skewed_cells, num_vertices))
    split_points = aggregate_by(
        nodes, ["stroke"], "collect_set(struct(pos, x, y)) AS cuts"
    )
    chains = _split_into_chains(
        paths.join(split_points.hint("merge"), "stroke", "left").drop("stroke")
    )
    return Network(chains, owners, steps_per_metre * UNITS_PER_STEP, skewed_tiles)


def cut_points(
    paths: DataFrame, cell_size: float, crowded: DataFrame, num_vertices: int
) -> DataFrame:
    """Return the intersection nodes ``x, y`` in the interior of each ``stroke``'s path.

    A node lies at the start of segment ``pos`` or inside it, and may be duplicated.
    ``num_vertices`` is the approximate total vertex count. Paths in the skewed cells given by
    ``crowded`` must be single segments.
    """

    def normalize_direction(df: DataFrame) -> DataFrame:
        return ascending(df.selectExpr("*", "IF(x1 = x2, y1 < y2, x1 < x2) AS ascends"))

    strokes = paths.select("stroke", "path")
    segments = normalize_direction(path_segments(strokes).drop("z1", "z2"))
    (cover,) = grid.split_covers_by_skew(
        [grid.SpatialJoinSide(segments)], crowded, cell_size
    )
    is_ordered = "IF(a_stroke = b_stroke, a_pos < b_pos, a_stroke < b_stroke)"
    is_consecutive = "a_stroke = b_stroke AND b_pos = a_pos + 1"
    is_bend = f"{is_consecutive} AND {A.dx} * {B.dy} != {A.dy} * {B.dx}"
    is_candidate = (
        f"{is_ordered} AND {planar.boxes_intersect(A, B)} AND NOT ({is_bend})"
    )
    a_cols, b_cols = (
        [f"{name} AS {side}_{name}" for name in segments.columns] for side in "ab"
    )
    tile_pairs = (
        normalize_direction(
            tiles.cell_segments(strokes, num_vertices, crowded, cell_size)
        )
        .selectExpr(
            "cell",
            *a_cols,
            f"collect_list(struct({', '.join(b_cols)})) {tiles.CELL_WINDOW} AS others",
        )
        .selectExpr(star_except("others"), "inline(others)")
        .filter(is_candidate)
    )
    pairs = union_rare_branch(
        tile_pairs,
        crowded,
        lambda: grid.self_join_unskewed_cells(
            tiles.restrict_to_skewed_tiles(cover, crowded), is_candidate
        ),
    )
    intersections = compute_intersection_points(pairs, on_grid=True).filter(
        f"cell = {grid.cell_of('x', 'y', cell_size)} AND (runs_along OR NOT ({is_consecutive}))"
    )

    def is_cut_expr(side: str) -> str:
        at_lower, at_upper = (
            f"(x = {side}_x{end} AND y = {side}_y{end})" for end in (1, 2)
        )
        at_start = f"{at_lower} = {side}_ascends AND {side}_pos > 0"
        return f"NOT ({at_lower} OR {at_upper}) OR ({at_start}) AS {side}_is_cut"

    unpivot_sides = "stack(2, a_stroke, a_pos, a_is_cut, b_stroke, b_pos, b_is_cut)"
    nodes = _to_node_units(
        intersections.selectExpr("*", is_cut_expr("a"), is_cut_expr("b"))
    )
    pairwise_nodes = nodes.selectExpr(
        f"{unpivot_sides} AS (stroke, pos, is_cut)", "x", "y"
    ).filter("is_cut")

    def sweep_skewed_cells() -> DataFrame:
        partition_keys = ["cell", "_pairing"]
        cells = assign_block_pairs(
            grid.subdivide_with_bounds(cover), ["cell"], _SWEPT_CAPACITIES
        )
        sweep = partial(
            sweeps.cut_crowds, keys=partition_keys, units_per_step=UNITS_PER_STEP
        )
        sorted_cells = cells.repartition(*partition_keys).sortWithinPartitions(
            *partition_keys
        )
        return sorted_cells.mapInArrow(
            sweep, "stroke bigint, pos int, x bigint, y bigint"
        )

    return union_rare_branch(pairwise_nodes.drop("is_cut"), crowded, sweep_skewed_cells)


def find_interior_intersections(
    segments: DataFrame, steps_per_metre: int = MM_PER_METRE
) -> DataFrame:
    """Return the nodes ``x, y`` where a segment ``b_`` intersects the interior of a segment ``a_``.

    Segments are in grid steps and nodes in node units. The result may contain duplicates.
    """
    segments_differ = " OR ".join(f"{a} != {b}" for a, b in zip(A, B))
    intersections = find_segment_intersections(
        segments, segments, segments_differ, grid.CELL_SIZE * steps_per_metre
    )
    is_interior = " AND ".join(f"NOT (x = a_x{end} AND y = a_y{end})" for end in (1, 2))
    return _to_node_units(intersections.filter(is_interior))


def _tile_columns(x: str, y: str, size: int | str) -> tuple[str, str]:
    return f"floor({y} / {size}) AS band", f"floor({x} / {size}) AS column"


def _find_skewed_cells_and_tiles(
    segments: DataFrame, cell_size: float
) -> tuple[DataFrame, DataFrame]:
    """Detect skewed cells and skewed tiles from the same sample."""
    side = grid.SpatialJoinSide(segments)
    cells = grid.explode_cells(sample_for_skew(segments), cell_size)
    tile = grid.cell_of("x1", "y1", _TILE_SIZE * cell_size / grid.CELL_SIZE)
    samples = [cells, sample_for_skew(segments).selectExpr(f"{tile} AS cell")]
    capacities = [_PAIRED_CAPACITIES, _TILE_CAPACITIES]
    skewed_keys = find_skewed_keys(samples, ["cell"], [side.extent, "0D"], capacities)
    skewed_cells = grid.compute_cell_subdivisions(
        skewed_keys.filter("load_0 > 1"), [side], cell_size
    )
    skewed_tiles = skewed_keys.filter("load_1 > 1").selectExpr(
        *grid.cell_indexes("cell"), "load_1"
    )
    skewed_tiles = skewed_tiles.toDF("column", "band", "load")
    return stage_rare_rows(skewed_cells, stem_from=skewed_keys), stage_rare_rows(
        skewed_tiles, stem_from=skewed_keys
    )


def _deduplicate_skewed_paths(
    paths: DataFrame, crowded: DataFrame, cell_size: float
) -> tuple[DataFrame, DataFrame]:
    """Replace paths in skewed cells with their distinct segments and return ``(paths, owners)``."""
    keys = paths.drop("stroke", "path").columns
    base_paths = paths.selectExpr("*", *(f"double(NULL) AS {name}" for name in PARENT))
    if is_known_empty(crowded):
        return base_paths, empty_like(base_paths.select(*PARENT, *keys))
    skewed_segments = grid.explode_cells(path_segments(paths), cell_size).join(
        crowded, "cell", "left_semi"
    )
    skewed_strokes = stage(skewed_segments.select("stroke").distinct())
    segments = ascending(
        path_segments(paths.join(skewed_strokes, "stroke", "left_semi"))
    )
    owners = stage(segments.selectExpr(*_SEGMENT.columns("parent_"), *keys))
    segment_path = (
        f"array({geo.vertex(*PARENT[:2])}, {geo.vertex(*PARENT[2:])}) AS path"
    )
    stroke_id = "~monotonically_increasing_id() AS stroke"
    deduplicated_paths = stage(
        owners.select(*PARENT).distinct().selectExpr("*", segment_path, stroke_id)
    )
    unskewed_paths = base_paths.join(skewed_strokes, "stroke", "left_anti")
    return (
        unskewed_paths.unionByName(deduplicated_paths, allowMissingColumns=True),
        owners,
    )


def _to_node_units(intersections: DataFrame) -> DataFrame:
    """Replace each intersection's ``x, y`` with its exact position, floored to node units."""

    def coordinate_expr(axis: str, delta: str, numerator: str) -> str:
        factors = (
            f"CAST({n} AS decimal(19, 0))"
            for n in (in_node_units(f"abs{delta}"), numerator)
        )
        crossing = f"{in_node_units(A.low(axis))} + {' * '.join(factors)} DIV whole"
        return f"IF(crosses, {crossing}, {in_node_units(axis)}) AS {axis}"

    denominator, numerator = (
        planar.exact_cross_product(u, B) for u in (A, Segment(A.x1, A.y1, B.x1, B.y1))
    )
    return intersections.selectExpr(
        "*", f"{denominator} AS whole", f"{numerator} AS share"
    ).selectExpr(
        star_except("x", "y", "whole", "share", "crosses", "runs_along"),
        coordinate_expr("x", A.dx, "share"),
        coordinate_expr("y", A.dy, f"IF({A.dy} < 0, whole - share, share)"),
    )


def _split_into_chains(paths: DataFrame) -> DataFrame:
    """Split each ``path`` at its ``cuts``, and at regular intervals to limit row size.

    A split point is located by its offset (``beyond``) from vertex ``pos``. Angles are
    pseudo-angles computed from the unsplit segment with a single division, so equal directions
    give equal doubles. They range from -1 (south) through 1 (north) towards 3.
    """

    def node_fields(vertex: str) -> str:
        return ", ".join(
            f"{in_node_units(f'{vertex}.{axis}')} AS {axis}" for axis in "xy"
        )

    def endpoint_expr(point: str, from_pos: str, to_pos: str) -> str:
        dx, dy = (f"(path[{to_pos}].{axis} - path[{from_pos}].{axis})" for axis in "xy")
        normalized_dy = f"{dy} / (abs{dx} + abs{dy})"
        return f"struct({point}.x AS x, {point}.y AS y, IF({dx} < 0, 2 - {normalized_dy}, {normalized_dy}) AS angle)"

    chunk_boundaries = f"array_append(sequence(0, size(path) - 1, {_SEGMENTS_PER_CHAIN}), size(path) - 1)"
    offset = " + ".join(
        f"abs(c.{axis} - {in_node_units(f'path[c.pos].{axis}')})" for axis in "xy"
    )
    split_points = f"""sort_array(concat(
        transform({chunk_boundaries}, n -> struct(n AS pos, 0L AS beyond, {node_fields("path[n]")})),
        transform(coalesce(cuts, array()),
            c -> struct(c.pos AS pos, {offset} AS beyond, c.x AS x, c.y AS y))))"""
    start = "stops[n]"
    last_pos = "(stop.pos - int(stop.beyond = 0))"
    interior_vertices = f"slice(path, {start}.pos + 2, {last_pos} - {start}.pos)"
    start_node = endpoint_expr(start, f"{start}.pos", f"{start}.pos + 1")
    end_node = endpoint_expr("stop", f"{last_pos} + 1", last_pos)
    chains = f"""transform(slice(stops, 2, size(stops)),
        (stop, n) -> IF(stop = {start}, NULL, struct({start_node}, {end_node}, {interior_vertices})))"""
    return (
        paths.selectExpr("*", f"{split_points} AS stops")
        .selectExpr(
            star_except("path", "cuts", "stops"), f"inline({chains}) AS (a, b, bends)"
        )
        .filter("bends IS NOT NULL")
        .selectExpr(
            "*", "a < b AS in_order", "IF(a < b, bends, reverse(bends)) AS turned"
        )
        .selectExpr(
            star_except("a", "b", "bends", "in_order", "turned"),
            *(
                f"IF(in_order, a.{name}, b.{name}) AS {name}1"
                for name in ("x", "y", "angle")
            ),
            *(
                f"IF(in_order, b.{name}, a.{name}) AS {name}2"
                for name in ("x", "y", "angle")
            ),
            *(
                f"CAST(turned.{axis} AS array<bigint>) AS {name}"
                for axis, name in zip("xy", BEND_COLUMNS)
            ),
        )
    )
