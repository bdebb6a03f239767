"""Detect and repair connectivity errors in road linework."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapseam.frames import aggregate_by, with_prefix
from mapseam.functions import geometry as geo
from mapseam.functions.planar import Segment
from mapseam.model import MM_PER_METRE, ROAD_LINEWORK, TABLES
from mapseam.operators.contacts import A, B
from mapseam.operators.graphs import connected_components, relabel
from mapseam.operators.grid import CELL_SIZE
from mapseam.operators.noding import (
    grid_segments,
    in_node_units,
    find_interior_intersections,
)
from mapseam.operators.proximity import neighbouring_points, segments_near_points
from mapseam.operators.shapes import (
    ascending,
    explode_paths,
    explode_vertices,
    in_millimetres,
    path_ends,
    path_segments,
)
from mapseam.operators.skew import balanced_join, lookup_join
from mapseam.operators.snapping import apply_edits
from mapseam.plans.eligibility import eligible_features
from mapseam.plans.linework import road_linework
from mapseam.sources.database import Database
from mapseam.sources.scratch import releasing_scratch, scratch_scope, stage

_CELL_SIZE_MM = CELL_SIZE * MM_PER_METRE
_PATH_KEYS = ("layer", "feature_id", "part")
_SEGMENT = Segment.named()


@releasing_scratch
def linework_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reach: float = 0.5,
) -> DataFrame:
    """Find endpoints that miss another line by less than ``reach``, leaving faces unclosed."""
    paths = _non_degenerate_paths(Database(spark, data_dir, output_dir))
    endpoint_keys = (*_PATH_KEYS, "which_end")
    # Coincident endpoints already touch another path, so only unshared endpoints can have a gap.
    nodes = aggregate_by(
        in_millimetres(
            path_ends(paths.filter(f"NOT {geo.is_closed_on_grid('path')}")), "x", "y"
        ),
        ["x", "y"],
        "count(*) AS ends",
        *(f"min({name}) AS {name}" for name in endpoint_keys),
    )
    segments = in_millimetres(
        path_segments(paths).select(*_PATH_KEYS, *_SEGMENT), *_SEGMENT
    )
    nearby_segments = segments_near_points(
        stage(nodes.filter("ends = 1")),
        with_prefix(segments, "other_", keep=_SEGMENT),
        reach * MM_PER_METRE,
        " OR ".join(f"{name} != other_{name}" for name in reversed(_PATH_KEYS)),
        _CELL_SIZE_MM,
    )
    gaps = aggregate_by(
        nearby_segments, endpoint_keys, f"min(distance) / {MM_PER_METRE} AS gap"
    )
    return gaps.filter(f"gap > 0 AND gap < {reach}D")


def close_line_end_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reach: float = 0.05,
) -> DataFrame:
    """Snap each cluster of nearby endpoints to its most frequent position.

    Publishes ``repaired_<layer>`` for the three linework layers and returns the moved endpoints.
    """
    db = Database(spark, data_dir, output_dir)
    paths = _non_degenerate_paths(db).selectExpr("*", "size(path) - 1 AS last_pos")
    endpoints = in_millimetres(path_ends(paths), "x", "y", cast="bigint")
    with scratch_scope(spark):
        nodes = stage(aggregate_by(endpoints, ["x", "y"], "count(*) AS ends"))
        moved_endpoints = stage(
            endpoints.join(
                _find_cluster_anchors(nodes, reach * MM_PER_METRE), ["x", "y"]
            )
        )
        outputs = {
            "moved_line_ends": moved_endpoints.select(
                *_PATH_KEYS, "which_end", "x_mm", "y_mm", "cluster_size"
            )
        }
        for name, layer in db.read_all(*ROAD_LINEWORK).items():
            spec = TABLES[name]
            edits = moved_endpoints.filter(f"layer = '{name}'").selectExpr(
                f"feature_id AS {spec.key}",
                "part",
                "ring",
                "IF(which_end = 'first', 0, last_pos) AS pos",
                "'moved' AS change",
                "0D AS along",
                *(f"{axis}_mm / {MM_PER_METRE} AS {axis}" for axis in "xy"),
                "z",
            )
            edits = edits.repartition(spec.key)
            outputs[f"repaired_{name}"] = apply_edits(
                layer, edits, [spec.key], spec.geometry
            )
        db.publish(outputs)
    return db.read("moved_line_ends")


@releasing_scratch
def unnoded_road_crossings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find ground-level roads that intersect without a shared vertex.

    This indicates a missing junction or an incorrect road level. Segments are deduplicated
    before the search, so duplicate roads are paired only at unnoded intersections.
    """
    roads = eligible_features(Database(spark, data_dir, output_dir), "roads")
    segments = grid_segments(roads.select("identificador", "geometria")).drop("part")
    segments = stage(ascending(segments))
    endpoints_sql = ", ".join(map(in_node_units, _SEGMENT))
    vertices = segments.selectExpr(
        "identificador AS lacking", f"stack(2, {endpoints_sql}) AS (x, y)"
    )
    intersections = stage(
        find_interior_intersections(
            stage(segments.select(*_SEGMENT).distinct())
        ).distinct()
    )
    intersection_vertices = vertices.join(
        intersections.select("x", "y"), ["x", "y"], "left_semi"
    )
    road_intersections = balanced_join(
        intersections, segments.toDF(*A, "lacking"), list(A)
    )
    missing_vertices = stage(
        road_intersections.join(
            intersection_vertices, ["lacking", "x", "y"], "left_anti"
        )
    )
    unnoded = (
        balanced_join(missing_vertices, segments.toDF(*B, "meeting"), list(B))
        .filter("lacking != meeting")
        .selectExpr(
            "least(lacking, meeting) AS road_a",
            "greatest(lacking, meeting) AS road_b",
            "x",
            "y",
        )
    )
    return aggregate_by(
        unnoded, ["road_a", "road_b"], "int(count(DISTINCT x, y)) AS point_count"
    )


@releasing_scratch
def road_network_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group centrelines into connected components by shared vertices to detect isolated roads."""
    roads = (
        Database(spark, data_dir, output_dir)
        .read("roads")
        .select("identificador", "geometria")
    )
    vertices = explode_vertices(roads.toDF("b", "geometria"))
    vertices = in_millimetres(vertices, "x", "y", cast="bigint")
    nodes = aggregate_by(vertices, ["x", "y"], "min(b) AS a", "max(b) AS last")
    adjacent_roads = lookup_join(vertices, nodes.filter("a != last"), ["x", "y"])
    labels = connected_components(adjacent_roads.select("a", "b").distinct())
    labelled_roads = relabel(
        roads.selectExpr("identificador", "identificador AS label"), "label", labels
    )
    components = aggregate_by(
        labelled_roads,
        ["label"],
        "min(identificador) AS component_id",
        "count(*) AS component_size",
    )
    return lookup_join(labelled_roads, components, ["label"]).drop("label")


def _non_degenerate_paths(db: Database) -> DataFrame:
    """Return the unrounded linework paths, excluding any that collapse to a point on the grid."""
    return explode_paths(road_linework(db)).filter(
        f"NOT {geo.is_degenerate_on_grid('path')}"
    )


def _find_cluster_anchors(nodes: DataFrame, reach: float) -> DataFrame:
    """Map non-anchor positions to their cluster's anchor as ``x, y, x_mm, y_mm, cluster_size``."""
    candidate_pairs = neighbouring_points(
        nodes, reach, "a_x < b_x OR (a_x = b_x AND a_y < b_y)", cell_size=16 * reach
    )
    clusters = connected_components(
        candidate_pairs.filter(f"distance < {reach}D").selectExpr(
            "concat_ws(' ', a_x, a_y) AS a", "concat_ws(' ', b_x, b_y) AS b"
        )
    )
    members = nodes.selectExpr("*", "concat_ws(' ', x, y) AS node").join(
        clusters, "node"
    )
    agg_exprs = ("min(struct(-ends, x, y)) AS anchor", "int(sum(ends)) AS cluster_size")
    return (
        lookup_join(
            members, aggregate_by(members, ["component"], *agg_exprs), ["component"]
        )
        .selectExpr("x", "y", "anchor.x AS x_mm", "anchor.y AS y_mm", "cluster_size")
        .filter("x != x_mm OR y != y_mm")
    )
