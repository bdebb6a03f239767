"""Distance-based spatial joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mapseam.frames import aggregate_by, with_prefix
from mapseam.functions import geometry as geo
from mapseam.functions import planar
from mapseam.functions.planar import Segment
from mapseam.operators.contacts import A, B, prepare_join_side
from mapseam.operators.grid import CELL_SIZE, SpatialJoinSide, cell_join
from mapseam.operators.shapes import explode_paths, path_segments
from mapseam.operators.skew import balanced_join
from mapseam.sources.scratch import stage

_MIN_RUN_LENGTH = 16


def segments_near_points(
    points: DataFrame,
    segments: DataFrame,
    reach: float,
    condition: str = "true",
    cell_size: float = CELL_SIZE,
) -> DataFrame:
    """Return one row per point-segment pair at most ``reach`` apart, with its ``distance``."""
    point, segment = Segment.point(), Segment.named()
    join_condition = (
        f"({condition}) AND {planar.boxes_intersect(point, segment, 2 * reach)}"
    )
    pairs = cell_join(
        SpatialJoinSide(points, point),
        SpatialJoinSide(segments, segment, reach),
        join_condition,
        cell_size=cell_size,
    )
    return _filter_by_distance(
        pairs, planar.distance_to_segment("x", "y", segment), reach
    )


def neighbouring_points(
    points: DataFrame,
    reach: float,
    condition: str = "true",
    on: Sequence[str] = (),
    cell_size: float = CELL_SIZE,
) -> DataFrame:
    """Return each ordered point pair ``a_``, ``b_`` within ``reach`` once, joined by ``on`` keys."""
    a = SpatialJoinSide(with_prefix(points, "a_", on), Segment.point("a_"))
    b = SpatialJoinSide(with_prefix(points, "b_", on), Segment.point("b_"), reach)
    pairs = cell_join(a, b, condition, on, cell_size)
    return _filter_by_distance(
        pairs, planar.distance_to_segment("a_x", "a_y", b.segment), reach
    )


def neighbouring_segments(
    left: DataFrame, right: DataFrame, reach: float, cell_size: float = CELL_SIZE
) -> DataFrame:
    """Join segments ``a_``, ``b_`` with bounding boxes within ``reach``, adding exact ``distance``.

    Pairs may be duplicated, so callers should aggregate first and then filter on the distance.
    """
    sides = prepare_join_side(left, "a_"), prepare_join_side(right, "b_")._replace(
        reach=reach
    )
    pairs = cell_join(
        *sides, planar.boxes_intersect(A, B, 1.001 * reach), cell_size=cell_size
    )
    return pairs.selectExpr(
        "*", f"{planar.distance_between_segments(A, B)} AS distance"
    )


def find_pairs_beyond_distance(
    pairs: DataFrame, left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return ``a_identificador, b_identificador, distance`` for pairs over ``threshold`` apart.

    A path of n vertices is split into runs of about sqrt(n). Bounding boxes give a lower bound
    on the distance and endpoints an upper bound. Bounds against the whole right line prune
    most pairs and most left runs before the join fans out. Bounds against its individual runs
    prune further, and the remaining candidates are compared segment by segment. A left line
    that appears in many pairs is distributed across tasks to avoid skew.
    """
    pair_keys = ["a_identificador", "b_identificador"]
    a_runs = stage(with_prefix(_split_into_runs(left), "a_"))
    b_runs = stage(with_prefix(_split_into_runs(right), "b_"))

    def lower_bound_expr(prefix: str) -> str:
        gaps = (
            f"greatest({prefix}a_{axis}min - b_{axis}max, b_{axis}min - {prefix}a_{axis}max, 0D)"
            for axis in "xy"
        )
        return f"hypot({', '.join(gaps)})"

    def upper_bound_expr(prefix: str) -> str:
        endpoints = (f"{prefix}a_{end}" for end in ("first", "last"))
        return f"least({', '.join(f'hypot({e}.x - b_first.x, {e}.y - b_first.y)' for e in endpoints)})"

    bounds_cols = a_runs.drop("a_identificador", "a_path").columns
    a_bounds = stage(
        aggregate_by(
            a_runs,
            pair_keys[:1],
            f"collect_list(struct({', '.join(bounds_cols)})) AS runs",
        )
    )
    bbox_aggs = (
        f"{agg}(b_{axis}{agg}) AS b_{axis}{agg}"
        for axis in "xy"
        for agg in ("min", "max")
    )
    pairs_with_bbox = stage(
        pairs.join(
            aggregate_by(b_runs, pair_keys[1:], "min(b_first) AS b_first", *bbox_aggs),
            pair_keys[1],
        )
    )
    candidate_runs = f"IF(_most > {threshold}D, filter(runs, run -> {lower_bound_expr('run.')} <= _most), NULL)"
    candidate_runs = geo.let(
        "_most",
        f"array_min(transform(runs, run -> {upper_bound_expr('run.')}))",
        candidate_runs,
    )
    candidates = stage(
        balanced_join(pairs_with_bbox, a_bounds, pair_keys[:1], right_is_unique=True)
        .selectExpr(*pair_keys, f"inline({candidate_runs})")
        .join(b_runs.drop("b_path"), pair_keys[1])
        .selectExpr(
            "*",
            f"min({upper_bound_expr('')}) OVER (PARTITION BY {', '.join(pair_keys)}) AS at_most",
        )
        .filter(f"at_most > {threshold}D AND {lower_bound_expr('')} <= at_most")
        .select(*pair_keys, "a_run", "b_run")
        .join(
            b_runs.select("b_identificador", "b_run", "b_path"),
            ["b_identificador", "b_run"],
        )
    )
    paths = a_runs.selectExpr("a_identificador", "a_run", "a_path AS path")
    segment_pairs = path_segments(
        balanced_join(candidates, paths, paths.columns[:2], right_is_unique=True)
    )
    segment_pairs = path_segments(
        segment_pairs.selectExpr(
            *pair_keys, *Segment.named().columns("a_"), "b_path AS path"
        )
    )
    segment_pairs = segment_pairs.selectExpr(
        *pair_keys, *A, *Segment.named().columns("b_")
    )
    min_distance = f"min({planar.distance_between_segments(A, B)}) AS distance"
    return aggregate_by(segment_pairs, pair_keys, min_distance).filter(
        f"distance > {threshold}D"
    )


def _split_into_runs(lines: DataFrame) -> DataFrame:
    run_length = f"greatest(int(sqrt(size(path))), {_MIN_RUN_LENGTH})"
    return (
        explode_paths(lines.select("identificador", "geometria"))
        .selectExpr(
            "identificador",
            "part",
            f"""posexplode(transform(sequence(1, greatest(size(path) - 1, 1), {run_length}),
                start -> slice(path, start, {run_length} + 1))) AS (nth, path)""",
        )
        .selectExpr(
            "identificador",
            "shiftleft(bigint(part), 32) + nth AS run",
            "path",
            "path[0] AS first",
            "element_at(path, -1) AS last",
            *(
                f"array_{agg}(path.{axis}) AS {axis}{agg}"
                for axis in "xy"
                for agg in ("min", "max")
            ),
        )
    )


def _filter_by_distance(
    pairs: DataFrame, distance_expr: str, reach: float
) -> DataFrame:
    return pairs.selectExpr("*", f"{distance_expr} AS distance").filter(
        f"distance <= {reach}D"
    )
