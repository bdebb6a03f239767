"""Snap lines and rings to target points by moving or inserting vertices.

The rules do not depend on the order of the targets:

1. Targets are deduplicated per feature and XY, keeping the lowest height.
2. Each target selects the nearest vertex within the tolerance (ties: the earliest).
3. A selected vertex moves to the nearest target that selected it (ties: lowest x, then y)
   and takes its height. Both endpoints of a closed path move together.
4. Any other target is inserted into the nearest segment of the moved shape within the
   tolerance (ties: the earliest), ordered by position along the segment.

Only segments near a target are evaluated. The result is a short list of edits, which is
applied to the stored rows. A layer and its targets are staged and bucketed by feature, so
none of these steps needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from mapseam.frames import identifier, run_concurrently, aggregate_by
from mapseam.functions import geometry as geo
from mapseam.functions import planar
from mapseam.functions.planar import Segment
from mapseam.model import SNAP_TOLERANCE
from mapseam.operators import grid
from mapseam.operators.containment import exclude_masked_points
from mapseam.operators.crossings import (
    count_vertices,
    find_crossing_locations,
    crossing_points,
    deduplicate_locations,
    find_line_intersections,
)
from mapseam.operators.grid import CELL_SIZE, SpatialJoinSide
from mapseam.operators.shapes import explode_paths, path_segments
from mapseam.operators.tiles import ROWS_PER_VERTEX
from mapseam.sources.scratch import BucketSpec, stage

# The types of change an edit can make to a path.
CHANGE_TYPES = ("inserted", "moved", "height_only")
# Round distances to this precision so floating-point noise cannot break a tie between
# collinear segments.
_DISTANCE_EPSILON = 2.0**-40
_SEGMENT = Segment.named()
_LINE_KEYS = ["identificador", "is_contour"]
# Target lists up to this length are scanned linearly for each segment.
_SHORT_LIST_LIMIT = 256


@dataclass(frozen=True)
class SnapResult:
    """Both layers after snapping, with all their rows and columns."""

    features: DataFrame
    contours: DataFrame
    # Computes the ``crossing_points`` used as targets; snapping never enumerates the pairs.
    points: Callable[[], DataFrame]


def snap_to_contours(
    features: DataFrame,
    contours: DataFrame,
    eligible: DataFrame | None = None,
    masks: DataFrame | None = None,
    tolerance: float = SNAP_TOLERANCE,
    cell_size: float = CELL_SIZE,
) -> SnapResult:
    """Give features and contours a shared vertex at each intersection, at the contour's height.

    Only the ``eligible`` rows of ``features`` are snapped (default: all). Points inside or on
    the boundary of the ``masks`` polygons are excluded.
    """
    eligible = features if eligible is None else eligible
    spark = features.sparkSession
    vertex_count = count_vertices(features, contours)
    buckets = BucketSpec.sized(spark, "identificador", ROWS_PER_VERTEX * vertex_count)

    def find_targets() -> DataFrame:
        intersections = find_line_intersections(
            eligible, contours, vertex_count, cell_size=cell_size
        )
        crossings = buckets.stage(deduplicate_locations(buckets.deal(intersections)))
        return (
            crossings
            if masks is None
            else buckets.scatter(exclude_masked_points(crossings, masks))
        )

    steps = (
        find_targets,
        partial(buckets.scatter, features),
        partial(buckets.scatter, contours),
    )
    targets, bucketed_features, bucketed_contours = run_concurrently(spark, steps)

    def snap(layer: DataFrame, predicate: str) -> DataFrame:
        edits = plan_edits(
            layer, targets.filter(predicate), ["identificador"], tolerance, cell_size
        )
        return apply_edits(layer, edits, ["identificador"])

    def find_points() -> DataFrame:
        crossings = crossing_points(eligible, contours, cell_size=cell_size)
        return (
            crossings
            if masks is None
            else exclude_masked_points(stage(crossings), masks)
        )

    return SnapResult(
        snap(bucketed_features, "NOT is_contour"),
        snap(bucketed_contours, "is_contour"),
        find_points,
    )


def snap_to_points(
    layer: DataFrame,
    points: DataFrame,
    keys: Sequence[str] = ("identificador",),
    tolerance: float = SNAP_TOLERANCE,
) -> DataFrame:
    """Snap each feature to the ``x, y, z`` points with matching keys."""
    targets = aggregate_by(points, [*keys, "x", "y"], "min(z) AS z")
    return apply_edits(layer, plan_edits(layer, targets, keys, tolerance), keys)


def plan_contour_edits(
    features: DataFrame,
    contours: DataFrame,
    masks: DataFrame | None = None,
    tolerance: float = SNAP_TOLERANCE,
    cell_size: float = CELL_SIZE,
) -> DataFrame:
    """Return the snapping edits for both layers, distinguished by ``is_contour``."""
    crossings = stage(find_crossing_locations(features, contours, cell_size=cell_size))
    targets = crossings if masks is None else exclude_masked_points(crossings, masks)
    shapes = features.selectExpr(
        "false AS is_contour", "identificador", "geometria"
    ).unionByName(
        contours.selectExpr("true AS is_contour", "identificador", "geometria")
    )
    return plan_edits(shapes, targets, _LINE_KEYS, tolerance, cell_size)


def plan_edits(
    layer: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    tolerance: float = SNAP_TOLERANCE,
    cell_size: float = CELL_SIZE,
) -> DataFrame:
    """Compute the snapping edits for targets that are unique on ``keys, x, y``.

    Returns ``keys, part, ring, pos, change, along, x, y, z``. The vertex at ``pos`` is
    'moved' or has a 'height_only' change, or a new vertex is 'inserted' after it. A target
    outside the tolerance produces no edit. Neither does one that matches an existing vertex,
    unless it changes the height.
    """
    return plan_shape_edits(layer, targets, keys, tolerance, cell_size=cell_size).drop(
        "shift", "beside"
    )


def plan_shape_edits(
    layer: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    tolerance: float = SNAP_TOLERANCE,
    epsilon: float = 0.0,
    cell_size: float = CELL_SIZE,
) -> DataFrame:
    """Like ``plan_segment_edits``, for whole shapes. Inputs bucketed by ``keys`` avoid a shuffle."""
    candidates = _segments_near(layer, targets, keys, 2 * tolerance, cell_size)
    return _edits(candidates, keys, tolerance, epsilon)


def editable_segments(layer: DataFrame) -> DataFrame:
    """Like ``explode_segments``, adding ``closing``: the last vertex index, or -1 for open paths."""
    closing_index = f"IF({geo.is_closed('path')}, size(path) - 1, -1) AS closing"
    return path_segments(explode_paths(layer).selectExpr("*", closing_index))


def plan_segment_edits(
    segments: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    tolerance: float = SNAP_TOLERANCE,
    epsilon: float = 0.0,
    cell_size: float = CELL_SIZE,
) -> DataFrame:
    """Like ``plan_edits``, for the ``editable_segments`` within twice the tolerance of a target.

    A target within ``epsilon`` of a vertex is treated as coincident with it. Each edit also
    includes ``shift``, the distance it displaces the line, and ``beside``, the nearby
    segments, which the edited line follows to within the tolerance.
    """
    radius = 2 * tolerance
    candidates = grid.plain_cell_join(
        SpatialJoinSide(targets.select(*keys, "x", "y", "z"), Segment.point()),
        SpatialJoinSide(segments, _SEGMENT, radius),
        f"{planar.distance_to_segment('x', 'y', _SEGMENT)} <= {radius}D",
        keys,
        cell_size=cell_size,
    )
    return _edits(candidates, keys, tolerance, epsilon)


def apply_edits(
    layer: DataFrame, edits: DataFrame, keys: Sequence[str], geometry: str = "geometria"
) -> DataFrame:
    """Apply edits in the ``plan_edits`` format to a layer, leaving everything else unchanged."""
    return _apply_patches(
        layer, _collect_patches(edits, keys).hint("merge"), keys, geometry
    )


def _edits(
    candidates: DataFrame, keys: Sequence[str], tolerance: float, epsilon: float
) -> DataFrame:
    """Apply the snapping rules to (target, segment) pairs at most twice the tolerance apart."""
    target_cols = [*keys, "x", "y", "z"]
    moved = _move_endpoints(_explode_endpoints(candidates), keys, tolerance).selectExpr(
        "*", f"{planar.distance_to_segment('x', 'y', _SEGMENT)} AS distance"
    )
    change_type = f"""CASE WHEN gap > {epsilon}D THEN 'moved'
        WHEN NOT old.z <=> z THEN 'height_only' END"""
    move_edit = f"struct(part, ring, pos, {change_type} AS change, 0D AS along)"
    along = planar.along("x", "y", _SEGMENT)
    insert_edit = f"struct(part, ring, pos, 'inserted' AS change, {along} AS along)"
    can_insert = f"pos = segment AND distance < {tolerance}D"
    sort_key = f"struct(rint(distance / {_DISTANCE_EPSILON}D), part, ring, pos)"
    outcomes = aggregate_by(
        moved,
        ["cell", *target_cols],
        "min(gap) AS gap",
        f"min(IF(wins, {move_edit}, NULL)) AS first_move",
        f"max(IF(wins, {move_edit}, NULL)) AS last_move",
        f"min_by({insert_edit}, IF({can_insert}, {sort_key}, NULL)) AS slot",
        f"coalesce(min(IF(wins, gap, NULL)), min(IF({can_insert}, distance, NULL))) AS shift",
        f"collect_list(IF(pos = segment, struct({', '.join(_SEGMENT)}), NULL)) AS beside",
    )
    # A target matches one vertex or both endpoints of a closed path, or falls back to insertion.
    edits = f"""CASE WHEN first_move.pos = last_move.pos THEN array(first_move)
        WHEN first_move.pos < last_move.pos THEN array(first_move, last_move)
        WHEN gap > {epsilon}D THEN array(slot) END"""
    planned = outcomes.selectExpr(
        *keys, f"inline({edits})", "x", "y", "z", "shift", "beside"
    )
    return planned.filter("change IS NOT NULL")


def _segments_near(
    layer: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    radius: float,
    cell_size: float,
) -> DataFrame:
    """Pair each target and its ``cell`` with its feature's ``editable_segments`` within ``radius``.

    The targets are prepended to the geometry as an extra part of zero-length paths. They are
    exploded along with it, then matched to its segments in a window by feature and cell.
    """
    target_lists = aggregate_by(
        targets, keys, "collect_list(struct(x, y, z)) AS _targets"
    )
    target_part = "array(transform(_targets, _t -> array(_t, _t)))"
    target_cells = (
        f"transform(_targets, _t -> {grid.cell_of('_t.x', '_t.y', cell_size)})"
    )
    shapes = layer.join(target_lists.hint("merge"), list(keys)).selectExpr(
        *keys,
        f"IF(size(_targets) <= {_SHORT_LIST_LIMIT}, {target_cells}, NULL) AS _cells",
        f"explode(array(struct(concat({target_part}, geometria.parts) AS parts))) AS geometria",
    )
    segment_cells = grid.explode_cells(editable_segments(shapes), cell_size, radius)
    is_target = f"part = 0 AND cell = {grid.cell_of('x1', 'y1', cell_size)}"
    targets_in_cell = f"""collect_set(IF({is_target}, {geo.vertex("x1", "y1", "z1")}, NULL))
        OVER (PARTITION BY cell, {", ".join(keys)})"""
    return (
        segment_cells.filter("_cells IS NULL OR array_contains(_cells, cell)")
        .selectExpr("* EXCEPT (_cells)", f"{targets_in_cell} AS _targets")
        .filter("part > 0")
        .selectExpr("* EXCEPT (part, _targets)", "part - 1 AS part", "inline(_targets)")
        .filter(f"{planar.distance_to_segment('x', 'y', _SEGMENT)} <= {radius}D")
    )


def _explode_endpoints(candidates: DataFrame) -> DataFrame:
    """Emit both endpoints of each segment that may be within tolerance of a target after moves.

    ``old`` is the original vertex at ``pos``, and ``gap`` is its distance to the target.
    ``joint`` equals ``pos``, except that a closed path's last vertex maps to its first.
    """
    candidates = candidates.withColumnRenamed("pos", "segment")
    start = geo.vertex("x1", "y1", "z1")
    end = geo.vertex("x2", "y2", "z2")
    endpoints = candidates.selectExpr(
        "*", f"stack(2, segment, {start}, segment + 1, {end}) AS (pos, old)"
    )
    return endpoints.selectExpr(
        "* EXCEPT (x1, y1, z1, x2, y2, z2, closing)",
        "IF(pos = closing, 0, pos) AS joint",
        f"{planar.norm('x - old.x', 'y - old.y')} AS gap",
    )


def _move_endpoints(
    endpoints: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Match targets to vertices, setting ``wins`` where an endpoint moves to its row's target.

    On the row of a segment's first endpoint, ``x1, y1, x2, y2`` is the segment after all moves.
    Windows are partitioned by target and by vertex, so they stay small even for long features.
    """
    feature_keys = ", ".join(keys)
    target_window = f"PARTITION BY cell, {feature_keys}, x, y, z"
    vertex_window = f"PARTITION BY {feature_keys}, part, ring, joint"
    sort_key = "struct(gap, part, ring, joint)"
    is_nearest = (
        f"gap < {tolerance}D AND {sort_key} = min({sort_key}) OVER ({target_window})"
    )
    ordered_window = f"OVER ({target_window} ORDER BY part, ring, segment, pos)"
    return (
        endpoints.selectExpr("*", f"{is_nearest} AS picks")
        .selectExpr(
            "*",
            f"min(IF(picks, struct(gap, x, y), NULL)) OVER ({vertex_window}) AS winner",
        )
        .selectExpr(
            "*",
            "winner.x = x AND winner.y = y AS wins",
            "coalesce(winner.x, old.x) AS x1",
            "coalesce(winner.y, old.y) AS y1",
        )
        .selectExpr(
            "*", f"lead(x1) {ordered_window} AS x2", f"lead(y1) {ordered_window} AS y2"
        )
    )


def _collect_patches(edits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per edited feature, with ``_patch`` mapping each path to its sorted edits.

    An edit goes after the first ``until`` original vertices, which continue at index ``resume``.
    """
    edit = """struct(IF(change = 'inserted', pos + 1, pos) AS until, pos + 1 AS resume,
        along, struct(x, y, z) AS vertex)"""
    sorted_edits = f"sort_array(collect_list({edit})) AS edits"
    paths = aggregate_by(edits, [*keys, "part", "ring"], sorted_edits)
    entry = f"struct({_path_key('part', 'ring')}, edits)"
    return aggregate_by(
        paths, keys, f"map_from_entries(collect_list({entry})) AS _patch"
    )


def _apply_patches(
    layer: DataFrame,
    patches: DataFrame,
    keys: Sequence[str],
    geometry: str = "geometria",
) -> DataFrame:
    start = "IF(n = 0, 0, _edits[n - 1].resume)"
    chunks = f"""transform(_edits, (edit, n) ->
        concat(slice(_path, {start} + 1, edit.until - {start}), array(edit.vertex)))"""
    tail = "slice(_path, element_at(_edits, -1).resume + 1, size(_path))"
    path = geo.let(
        "_edits",
        f"try_element_at(_patch, {_path_key('_part', '_ring')})",
        f"IF(_edits IS NULL, _path, concat(flatten({chunks}), {tail}))",
    )
    parts = f"""transform({geometry}.parts,
        (_paths, _part) -> transform(_paths, (_path, _ring) -> {path}))"""
    edited = f"IF(_patch IS NULL, {geometry}, {geo.with_parts(geometry, parts)}) AS {geometry}"
    columns = [
        edited if name == geometry else identifier(name) for name in layer.columns
    ]
    return layer.join(patches.select(*keys, "_patch"), list(keys), "left").selectExpr(
        *columns
    )


def _path_key(part: str, ring: str) -> str:
    return f"shiftleft(bigint({part}), 32) + {ring}"
