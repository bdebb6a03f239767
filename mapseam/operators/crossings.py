"""Find feature-contour intersections and measure height errors and vertex gaps at them."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from mapseam.frames import star_except, aggregate_by, union_all
from mapseam.functions import geometry as geo
from mapseam.functions import planar
from mapseam.functions.planar import Segment
from mapseam.operators import grid, tiles
from mapseam.operators.contacts import (
    A,
    B,
    compute_intersection_points,
    prepare_join_side,
    find_segment_intersections,
)
from mapseam.operators.grid import CELL_SIZE, Region, SpatialJoinSide, plain_cell_join
from mapseam.operators.shapes import (
    ascending,
    explode_paths,
    explode_segments,
    explode_vertices,
    plain_segments,
)
from mapseam.operators.skew import lookup_join
from mapseam.sources.scratch import measured, union_rare_branch, stage, stage_rare_rows

_SEGMENT = Segment.named()


class DistinctContours(NamedTuple):
    """Contours deduplicated by exact geometry, for reports that only need counts."""

    rows: DataFrame
    # ``cdn_identificador, copies`` for the retained rows that had duplicates.
    piles: DataFrame

    @classmethod
    def of(cls, contours: DataFrame) -> DistinctContours:
        """Keep the lowest key per geometry, shuffling only hashes to find the duplicates."""
        digest = "sha2(to_json(geometria.parts), 256) AS shape"
        hashes = contour_heights(contours).selectExpr("identificador", digest)
        agg_exprs = ("min(identificador) AS cdn_identificador", "count(*) AS copies")
        duplicate_groups = stage_rare_rows(
            aggregate_by(hashes, ["shape"], *agg_exprs).filter("copies > 1")
        )
        duplicates = hashes.join(duplicate_groups, "shape").filter(
            "identificador != cdn_identificador"
        )
        duplicates = stage_rare_rows(
            duplicates.select("identificador"), stem_from=duplicate_groups
        )
        return cls(
            contours.join(duplicates, "identificador", "left_anti"),
            duplicate_groups.drop("shape"),
        )

    def weighted(self, crossings: DataFrame) -> DataFrame:
        """Add each contour's ``copies`` count to crossings computed against ``rows``."""
        with_counts = lookup_join(crossings, self.piles, ["cdn_identificador"], "left")
        return with_counts.fillna({"copies": 1})


def contour_heights(contours: DataFrame) -> DataFrame:
    """Return ``identificador, height, geometria`` for contours with a non-null height."""
    height = geo.height("geometria")
    return contours.filter(f"{height} IS NOT NULL").selectExpr(
        "identificador", f"{height} AS height", "geometria"
    )


def contour_segments(contours: DataFrame) -> DataFrame:
    """Explode contours with a non-null height into segments, keeping ``identificador, height``."""
    return plain_segments(contour_heights(contours), "identificador", "height")


def crossing_points(
    features: DataFrame,
    contours: DataFrame,
    keys: Sequence[str] = ("identificador",),
    cell_size: float = CELL_SIZE,
    within: Region | None = None,
) -> DataFrame:
    """Find the distinct points where each feature crosses or touches each contour.

    A collinear overlap yields both lines' vertices along it, and polygons are tested by their
    rings. Returns the feature's ``keys``, ``cdn_identificador``, ``x, y``, the contour's
    height ``z``, and ``computed``, which is false where the point is a stored vertex.
    ``within`` restricts the search to a region, so that no data outside it is shuffled.
    """
    feature_segs, contour_segs = _segments_in_region(features, contours, keys, within)
    intersections = find_segment_intersections(
        feature_segs, contour_segs, cell_size=cell_size, within=within
    )
    points = _deduplicate_points(intersections, keys)
    return within.points(points) if within else points


def find_crossing_locations(
    features: DataFrame,
    contours: DataFrame,
    keys: Sequence[str] = ("identificador",),
    cell_size: float = CELL_SIZE,
) -> DataFrame:
    """Find the ``crossing_points`` per feature and per contour, rather than per pair.

    Returns ``keys, is_contour, x, y, computed`` and the minimum height ``z`` at each location.
    Contour rows populate only the first key. To avoid a many-to-many join of duplicates, segments
    in skewed cells are deduplicated first and their intersections joined back to every duplicate.
    """
    vertex_count = count_vertices(features, contours)
    return deduplicate_locations(
        find_line_intersections(features, contours, vertex_count, keys, cell_size)
    )


def count_vertices(*layers: DataFrame) -> int:
    """Return the total number of vertices across the layers."""
    counts = (
        layer.selectExpr(f"{geo.vertex_count('geometria')} AS n") for layer in layers
    )
    return measured(union_all(counts), "coalesce(sum(n), 0)")[1]


def find_line_intersections(
    features: DataFrame,
    contours: DataFrame,
    vertex_count: int,
    keys: Sequence[str] = ("identificador",),
    cell_size: float = CELL_SIZE,
) -> DataFrame:
    """Return the rows of ``find_crossing_locations`` before deduplication.

    ``vertex_count`` is the approximate total number of vertices in both layers.
    """
    feature_segs, contour_segs = _segments_in_region(features, contours, keys, None)
    sides = [
        prepare_join_side(feature_segs, "a_"),
        prepare_join_side(contour_segs, "b_"),
    ]
    skewed_cells = grid.find_skewed_cells(sides, cell_size)
    pairs = _find_candidate_pairs_by_tile(
        features, contours, vertex_count, keys, skewed_cells, cell_size
    )

    def intersect_skewed_tiles() -> DataFrame:
        covers = grid.split_covers_by_skew(sides, skewed_cells, cell_size)
        return _intersect_covers(
            *(tiles.restrict_to_skewed_tiles(cover, skewed_cells) for cover in covers),
            skewed_cells,
            keys,
        )

    return union_rare_branch(
        _assign_to_lines(compute_intersection_points(pairs), keys),
        skewed_cells,
        intersect_skewed_tiles,
    )


def find_unsnapped_candidates(
    features: DataFrame, contours: DataFrame, keys: Sequence[str] = ("identificador",)
) -> DataFrame:
    """Return the ``crossing_points`` that may be unsnapped.

    Includes every crossing that is not a 3D vertex of both lines, and possibly false positives.
    """
    feature_segs, contour_segs = _segments_in_region(features, contours, keys, None)
    sides = [
        prepare_join_side(feature_segs, "a_"),
        prepare_join_side(contour_segs, "b_"),
    ]
    skewed_cells = grid.find_skewed_cells(sides)
    vertex_count = count_vertices(features, contours)
    pairs = _find_candidate_pairs_by_tile(
        features, contours, vertex_count, keys, skewed_cells, CELL_SIZE, with_ends=True
    )
    point = geo.vertex("x", "y", "b_height")
    is_shared_vertex = " AND ".join(
        f"array_contains({side}_ends, {point})" for side in "ab"
    )

    def intersect_skewed_tiles() -> DataFrame:
        covers = (
            tiles.restrict_to_skewed_tiles(cover, skewed_cells)
            for cover in grid.split_covers_by_skew(sides, skewed_cells, CELL_SIZE)
        )
        join_args = *covers, planar.boxes_intersect(A, B)
        return compute_intersection_points(
            grid.join_unskewed_cells(*join_args).unionByName(
                grid.join_skewed_cells(*join_args)
            )
        )

    unskewed = (
        compute_intersection_points(pairs)
        .filter(f"NOT ({is_shared_vertex})")
        .drop("a_ends", "b_ends")
    )
    return _deduplicate_points(
        union_rare_branch(unskewed, skewed_cells, intersect_skewed_tiles), keys
    )


def find_segment_crossing_locations(
    feature_segs: DataFrame,
    contour_segs: DataFrame,
    keys: Sequence[str],
    cell_size: float = CELL_SIZE,
) -> DataFrame:
    """Like ``find_crossing_locations``, but takes feature segments and ``contour_segments``."""
    sides = [
        prepare_join_side(feature_segs, "a_"),
        prepare_join_side(contour_segs, "b_"),
    ]
    skewed_cells = grid.find_skewed_cells(sides, cell_size)
    return deduplicate_locations(
        _intersect_covers(
            *grid.split_covers_by_skew(sides, skewed_cells, cell_size),
            skewed_cells,
            keys,
        )
    )


def deduplicate_locations(intersections: DataFrame) -> DataFrame:
    """Deduplicate ``find_line_intersections`` output to one row per line and location."""
    group_cols = intersections.drop("z", "computed").columns
    return aggregate_by(
        intersections, group_cols, "min(z) AS z", "bool_and(computed) AS computed"
    )


def locate_points_on_segments(
    points: DataFrame, segments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each point to every segment of its own line that passes through it.

    ``offset`` is the point's distance from the start of the segment.
    """
    distance = planar.distance_to_segment("x", "y", _SEGMENT)
    sides = SpatialJoinSide(points, Segment.point()), SpatialJoinSide(segments)
    pairs = plain_cell_join(
        *sides, f"{distance} <= {planar.rounding_tolerance('x', 'y')}", keys
    )
    return pairs.selectExpr("*", f"{planar.norm('x - x1', 'y - y1')} AS offset")


def height_errors(
    lines: DataFrame,
    contours: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str] = (),
    within: Region | None = None,
) -> DataFrame:
    """Return the crossings of 3D lines with ``error``, the line height minus the contour height.

    The line's height is interpolated along its first segment through the point.
    """
    lines = lines.filter(f"{geo.height('geometria')} IS NOT NULL")
    crossings = crossing_points(lines, contours, [*keys, *carry], within=within)
    segments = explode_segments(lines.select(*keys, "geometria")).filter(
        "x1 != x2 OR y1 != y2"
    )
    line_height = (
        f"IF(x = x2 AND y = y2, z2, z1 + (z2 - z1) * offset / {_SEGMENT.length})"
    )
    return aggregate_by(
        locate_points_on_segments(crossings, segments, keys),
        crossings.columns,
        f"min_by({line_height} - z, shiftleft(bigint(part), 32) + pos) AS error",
    )


def weighted_height_errors(
    lines: DataFrame,
    contours: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute ``height_errors`` against deduplicated contours, with ``copies`` as the weight."""
    distinct_contours = DistinctContours.of(contours)
    return distinct_contours.weighted(
        height_errors(lines, distinct_contours.rows, keys, carry)
    )


def path_profiles(
    lines: DataFrame, contours: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """List each path's vertices and contour crossings by ``station`` (distance along the path).

    Returns ``keys, part, station``, plus ``pos`` for a vertex and ``height`` for a crossing.
    A crossing is placed where the path first reaches it and takes the minimum height there.
    """
    locations = find_crossing_locations(lines, contours, keys).filter("NOT is_contour")
    path_keys = [*keys, "part"]
    segments = explode_segments(lines.select(*keys, "geometria"))
    first_crossings = aggregate_by(
        locate_points_on_segments(locations, segments, keys),
        [*path_keys, "x", "y", "z"],
        "min(pos) AS pos",
        "min_by(offset, pos) AS offset",
    ).selectExpr(*path_keys, "pos", "0D AS step", "offset", "z AS height")
    # Each vertex adds its incoming segment's length and sorts before the crossings that follow it.
    endpoints = f"array(struct(pos, 0D AS step), struct(pos + 1 AS pos, {_SEGMENT.length} AS step))"
    vertices = segments.selectExpr(
        *path_keys,
        f"inline(slice({endpoints}, IF(pos = 0, 1, 2), 2))",
        "0D AS offset",
        "double(NULL) AS height",
    )
    running_window = f"""OVER (PARTITION BY {", ".join(path_keys)} ORDER BY pos, height NULLS FIRST
        ROWS UNBOUNDED PRECEDING)"""
    return vertices.unionByName(first_crossings).selectExpr(
        *path_keys,
        f"sum(step) {running_window} + offset AS station",
        "IF(height IS NULL, pos, NULL) AS pos",
        "height",
    )


def with_nearest_vertices(
    crossings: DataFrame,
    features: DataFrame,
    contours: DataFrame,
    max_distance: float,
    same_height: bool = False,
) -> DataFrame:
    """Add ``feature_gap`` and ``contour_gap``, the distances to each line's nearest vertex.

    A gap is null if no vertex is within ``max_distance``. With ``same_height``, only vertices at
    the crossing's height count. ``lacks_vertex`` is true if either line has no vertex in range
    at any height. Crossings and features are keyed by ``layer`` and ``identificador``.
    """
    geometries = features.selectExpr(
        "layer AS owner", "identificador AS owner_id", "geometria"
    )
    geometries = geometries.union(
        contours.selectExpr("'contours'", "identificador", "geometria")
    )
    vertices = explode_vertices(geometries).selectExpr(
        "owner", "owner_id", "x AS vertex_x", "y AS vertex_y", "z AS vertex_z"
    )
    owners_expr = "stack(2, layer, identificador, 'contours', cdn_identificador) AS (owner, owner_id)"
    distance = planar.norm("x - vertex_x", "y - vertex_y")
    nearby_vertices = plain_cell_join(
        SpatialJoinSide(crossings.selectExpr("*", owners_expr), Segment.point()),
        SpatialJoinSide(vertices, Segment.point("vertex_"), max_distance),
        f"{distance} <= {max_distance}D",
        ["owner", "owner_id"],
        how="left",
    )
    gap_expr = f"IF(z = vertex_z, {distance}, NULL)" if same_height else distance
    return aggregate_by(
        nearby_vertices.selectExpr(star_except("vertex_z"), f"{gap_expr} AS gap"),
        crossings.columns,
        "bool_or(vertex_x IS NULL) AS lacks_vertex",
        "min(IF(owner = 'contours', NULL, gap)) AS feature_gap",
        "min(IF(owner = 'contours', gap, NULL)) AS contour_gap",
    )


def _segments_in_region(
    features: DataFrame, contours: DataFrame, keys: Sequence[str], region: Region | None
) -> tuple[DataFrame, DataFrame]:
    if region:
        features = region.features(features)
        contours = region.features(contours)
    return plain_segments(features, *keys), contour_segments(contours)


def _intersect_covers(
    feature_cover: grid.CellCover,
    contour_cover: grid.CellCover,
    skewed_cells: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Join two covers by cell and return rows in the ``find_line_intersections`` schema."""
    feature_cols = [f"a_{key}" for key in keys]
    join_condition = planar.boxes_intersect(A, B)

    def intersect_skewed_cells() -> DataFrame:
        group_cols = contour_cover.crowded.drop("b_identificador", "b_height").columns
        deduplicated_covers = (
            feature_cover._replace(
                crowded=feature_cover.crowded.drop(*feature_cols).distinct()
            ),
            contour_cover._replace(
                crowded=aggregate_by(
                    contour_cover.crowded, group_cols, "min(b_height) AS b_height"
                )
            ),
        )
        intersections = stage(
            compute_intersection_points(
                grid.join_skewed_cells(*deduplicated_covers, join_condition)
            )
        )
        feature_segs = feature_cover.crowded.select(*A, *feature_cols).distinct()
        contour_segs = contour_cover.crowded.select(
            *B, "b_identificador", "b_height"
        ).distinct()
        feature_points = intersections.join(feature_segs.hint("merge"), list(A))
        contour_points = intersections.drop("b_height").join(
            contour_segs.hint("merge"), list(B)
        )
        return _assign_to_lines(feature_points, keys, [False]).unionByName(
            _assign_to_lines(contour_points, keys, [True])
        )

    unskewed = _assign_to_lines(
        compute_intersection_points(
            grid.join_unskewed_cells(feature_cover, contour_cover, join_condition)
        ),
        keys,
    )
    return union_rare_branch(unskewed, skewed_cells, intersect_skewed_cells)


def _assign_to_lines(
    intersections: DataFrame,
    keys: Sequence[str],
    is_contour: Sequence[bool] = (False, True),
) -> DataFrame:
    """Unpivot each intersection into a row for its feature, its contour, or both."""
    feature_values = ", ".join([*(f"a_{key}" for key in keys), "false"])
    contour_values = ", ".join(["b_identificador", *["NULL"] * (len(keys) - 1), "true"])
    stack_values = ", ".join(
        contour_values if flag else feature_values for flag in is_contour
    )
    stack_expr = (
        f"stack({len(is_contour)}, {stack_values}) AS ({', '.join(keys)}, is_contour)"
    )
    return intersections.selectExpr(
        stack_expr, "x", "y", "b_height AS z", "crosses AS computed"
    )


def _deduplicate_points(intersections: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = intersections.selectExpr(
        *(f"a_{key} AS {key}" for key in keys),
        "b_identificador AS cdn_identificador",
        "x",
        "y",
        "b_height AS z",
        "crosses",
    )
    return aggregate_by(renamed, renamed.columns[:-1], "bool_and(crosses) AS computed")


def _find_candidate_pairs_by_tile(
    features: DataFrame,
    contours: DataFrame,
    vertex_count: int,
    keys: Sequence[str],
    skewed_cells: DataFrame,
    cell_size: float,
    with_ends: bool = False,
) -> DataFrame:
    """Pair feature (``a_``) and contour (``b_``) segments that may intersect in unskewed tiles."""
    feature_cols = [f"a_{key}" for key in keys]
    contour_cols = ["b_identificador", "b_height"]
    feature_lines = features.select(*keys, "geometria").toDF(*feature_cols, "geometria")
    contour_lines = contour_heights(contours).toDF(*contour_cols, "geometria")
    paths = explode_paths(
        feature_lines.unionByName(contour_lines, allowMissingColumns=True)
    )
    cells = ascending(
        tiles.cell_segments(paths, vertex_count, skewed_cells, cell_size, with_ends)
    )
    a_cols, b_cols = (
        [f"{name} AS {side}_{name}" for name in (*_SEGMENT, *["ends"] * with_ends)]
        for side in "ab"
    )
    contour_struct = (
        f"IF(b_height IS NULL, NULL, struct({', '.join([*contour_cols, *b_cols])}))"
    )
    return (
        cells.selectExpr(
            "*", f"collect_list({contour_struct}) {tiles.CELL_WINDOW} AS levels"
        )
        .filter("b_height IS NULL")
        .selectExpr(*feature_cols, *a_cols, "inline(levels)")
        .filter(planar.boxes_intersect(A, B))
    )
