"""Validate and repair the contour layer, on which every snapped height depends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapseam.frames import star_except, aggregate_by, with_prefix
from mapseam.functions import geometry as geo
from mapseam.functions.planar import Segment
from mapseam.model import SRID
from mapseam.operators.contacts import find_segment_intersections
from mapseam.operators.crossings import contour_heights
from mapseam.operators.graphs import nearest_sinks, position_key
from mapseam.operators.nesting import innermost_rings
from mapseam.operators.proximity import neighbouring_points
from mapseam.operators.sewing import merge_connected_paths
from mapseam.operators.shapes import (
    explode_paths,
    path_ends,
    path_segments,
    plain_segments,
)
from mapseam.operators.skew import balanced_join, lookup_join
from mapseam.sources.database import Database
from mapseam.sources.scratch import releasing_scratch, scratch_scope, stage

# The vertical distance between contours, in metres.
CONTOUR_INTERVAL = 5.0
_TILE_SIZE = 4096


def contour_height_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: float = CONTOUR_INTERVAL,
) -> DataFrame:
    """Return each contour's height, as used for snapping, with a validation status."""
    contours = _with_heights(Database(spark, data_dir, output_dir))
    heights = f"{geo.vertices('geometria')}.z"
    status = f"""CASE WHEN NOT {geo.has_vertices("geometria")} THEN 'no_geometry'
        WHEN height IS NULL THEN 'no_height'
        WHEN z_min != z_max THEN 'not_level'
        WHEN mod(height, {interval}D) != 0 THEN 'off_interval' ELSE 'ok' END AS status"""
    return contours.selectExpr(
        "*", f"array_min({heights}) AS z_min", f"array_max({heights}) AS z_max"
    ).selectExpr(star_except("geometria"), status)


@releasing_scratch
def intersecting_contours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find contours that 'overlap', form a 'crossing', or meet in a 'joint' at unequal heights."""
    contours = _with_heights(Database(spark, data_dir, output_dir))
    hashed = contours.selectExpr("*", f"{geo.digest('geometria')} AS shape")
    contours_by_shape = stage(
        hashed.selectExpr("shape", "struct(identificador, height) AS contour")
    )
    # Compute relations once per distinct shape, then join them back to all its duplicates.
    shapes = aggregate_by(hashed, ["shape"], "count(*) > 1", "any_value(geometria)")
    shapes = stage(shapes.toDF("identificador", "is_copied", "geometria"))
    pairs = _find_spatial_relations(shapes).toDF("a_shape", "b_shape", "relation")
    for side in ("a_", "b_"):
        pairs = balanced_join(
            stage(pairs), with_prefix(contours_by_shape, side), [f"{side}shape"]
        )
    return (
        pairs.filter("a_shape != b_shape OR a_contour < b_contour")
        .filter("relation != 'joint' OR a_contour.height != b_contour.height")
        .selectExpr(
            "least(a_contour, b_contour) a",
            "greatest(a_contour, b_contour) b",
            "relation",
        )
        .select(
            "a.identificador", "b.identificador", "relation", "a.height", "b.height"
        )
        .toDF("contour_a", "contour_b", "relation", "height_a", "height_b")
    )


@releasing_scratch
def contour_end_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reach: float = 1.0,
) -> DataFrame:
    """Find gaps shorter than ``reach`` between dangling endpoints of equal-height contours."""
    paths = explode_paths(
        contour_heights(Database(spark, data_dir, output_dir).read("contours"))
    )
    endpoint_keys = ("identificador", "part", "which_end")
    locations = aggregate_by(
        path_ends(paths.filter(f"NOT {geo.is_closed('path')}")),
        ["x", "y", "height"],
        "count(*) AS ends",
        *(f"min({name}) AS {name}" for name in endpoint_keys),
    )
    dangles = stage(locations.filter("ends = 1").drop("ends"))
    pairs = neighbouring_points(
        dangles, reach, "a_identificador != b_identificador", on=["height"]
    )
    return aggregate_by(
        pairs.filter(f"distance < {reach}D"),
        [f"a_{name}" for name in endpoint_keys],
        "min(struct(distance, b_identificador)).b_identificador",
        "min(distance)",
    ).toDF(*endpoint_keys, "other_id", "gap")


def merge_contour_pieces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge contour pieces of equal height into continuous lines, and publish them as a layer."""
    db = Database(spark, data_dir, output_dir)
    line = geo.make_geometry("'LineString'", SRID, "array(array(path))")
    attribute_cols = ("first_id", "first_part", "height", "piece_count")
    with scratch_scope(spark):
        merged = merge_connected_paths(
            explode_paths(contour_heights(db.read("contours"))), ["height"]
        )
        db.publish(
            {
                "merged_contours": merged.selectExpr(
                    *attribute_cols, f"{line} AS geometria"
                )
            }
        )
    return db.read("merged_contours").selectExpr(
        *attribute_cols,
        f"bigint({geo.vertex_count('geometria')}) AS vertex_count",
        f"{geo.length('geometria')} AS length",
        f"{geo.is_closed('geometria.parts[0][0]')} AS is_closed",
    )


@releasing_scratch
def fill_contour_heights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer the heights of 2D contours from the nearest pieces connected to them end to end.

    The search runs on two copies of the graph of contours and endpoints. Heights are negated
    in one copy, so it finds the maximum height while the other finds the minimum.
    """
    contours = _with_heights(Database(spark, data_dir, output_dir))
    start = geo.first_vertex("geometria")
    node_id = f"concat_ws(' ', {position_key(f'{start}.x', f'{start}.y', _TILE_SIZE)}, identificador)"
    endpoints = (
        path_ends(explode_paths(contours.selectExpr("*", f"{node_id} AS contour")))
        .selectExpr("*", "explode(array(1, -1)) AS sign")
        .selectExpr(
            "identificador",
            "sign",
            "sign * height AS value",
            "concat(contour, '/', sign) AS contour",
            f"concat({position_key('x', 'y', _TILE_SIZE)}, '/', sign) AS node",
        )
    )
    endpoints_2d = stage(endpoints.filter("value IS NULL").drop("value"))
    edges = endpoints_2d.selectExpr(
        "stack(2, contour, node, 1, node, contour, 0) AS (node, via, hops)"
    )
    sinks = aggregate_by(
        endpoints.filter("value IS NOT NULL"), ["node"], "min(value) AS value"
    )
    routes = nearest_sinks(
        edges, sinks.join(endpoints_2d.select("node").distinct(), "node", "left_semi")
    )
    return aggregate_by(
        endpoints_2d.join(
            routes.withColumnRenamed("node", "contour"), "contour", "left"
        ),
        ["identificador"],
        "int(min(hops)) AS hops",
        "min(sign * value) AS height",
        "min(sign * value) != max(sign * value) AS is_ambiguous",
    )


@releasing_scratch
def contour_nesting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the containment tree of closed contours to reveal missing or incorrect levels."""
    contours = contour_heights(Database(spark, data_dir, output_dir).read("contours"))
    closed_contours = stage(
        explode_paths(contours.filter("size(flatten(geometria.parts)) = 1"))
        .filter(geo.is_closed("path"))
        .selectExpr(
            "identificador",
            "height",
            f"rint(abs({geo.signed_area('path')})) AS size",
            "path[0].x AS x",
            "path[0].y AS y",
            f"transform(path, v -> {geo.vertex('v.x', 'v.y')}) AS path",
        )
    )
    # Deduplicate identical rings: only the lowest key can be a parent, and all share one parent.
    shapes = aggregate_by(
        closed_contours, ["path"], "min(struct(size, identificador, height)) AS ring"
    )
    rings = path_segments(shapes).select("ring", *Segment.named())
    join_keys = ["x", "y", "size"]
    parents = innermost_rings(closed_contours, rings).withColumnRenamed(
        "ring", "parent"
    )
    tree = stage(
        lookup_join(closed_contours, parents, join_keys, "left").selectExpr(
            "identificador",
            "parent.identificador AS parent_id",
            "height - parent.height AS height_step",
        )
    )
    edges = tree.selectExpr("identificador AS node", "parent_id AS via", "1 AS hops")
    roots = edges.filter("via IS NULL").selectExpr("node", "node AS value")
    hierarchy = nearest_sinks(edges, roots).selectExpr(
        "node AS identificador", "int(hops) AS depth", "value AS root_id"
    )
    return tree.join(hierarchy, "identificador")


def _with_heights(db: Database) -> DataFrame:
    """Read all contours with a ``height`` column, which is null where the height is missing."""
    height = f"{geo.height('geometria')} AS height"
    return db.read("contours").selectExpr("identificador", height, "geometria")


def _find_spatial_relations(lines: DataFrame) -> DataFrame:
    """Return the keys and relation of each intersecting pair. ``is_copied`` lines also self-match."""
    pair_keys = ["a_identificador", "b_identificador"]
    intersections = find_segment_intersections(
        plain_segments(lines, "identificador", "is_copied"),
        plain_segments(lines, "identificador"),
        f"{' < '.join(pair_keys)} OR ({' = '.join(pair_keys)} AND a_is_copied)",
    )
    endpoints = (
        path_ends(explode_paths(lines)).select("identificador", "x", "y").distinct()
    )
    for side in "ab":
        join_keys = [f"{side}_identificador", "x", "y"]
        endpoint_flags = endpoints.toDF(*join_keys).selectExpr(
            "*", f"true AS {side}_ends"
        )
        intersections = intersections.join(endpoint_flags, join_keys, "left")
    relation = """CASE WHEN bool_or(runs_along) THEN 'overlap'
        WHEN bool_and((a_ends AND b_ends) IS true) THEN 'joint' ELSE 'crossing' END AS relation"""
    return aggregate_by(intersections, pair_keys, relation)
