"""Standalone jobs for each step of building a planar network and its faces from road linework."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapseam.frames import aggregate_by
from mapseam.functions import geometry as geo
from mapseam.functions.planar import Segment
from mapseam.model import MM_PER_METRE, ROAD_LINEWORK
from mapseam.operators.faces import loose_edges, polygonize
from mapseam.operators.noding import merge_linework, node_lines, round_paths_to_grid
from mapseam.operators.relational import with_row_id
from mapseam.operators.shapes import (
    drop_degenerate,
    drop_z,
    explode_parts,
    path_vertices,
    quantize,
)
from mapseam.sources.database import Database
from mapseam.sources.scratch import releasing_scratch, scratch_scope

_STRETCH = Segment.named()


def round_road_edges_to_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a copy of the road edges at millimetre precision and return the remaining vertices.

    In the result, ``part`` is the path's index in the original, unrounded geometry.
    """
    db = Database(spark, data_dir, output_dir)
    edges = db.read("road_edges")
    db.publish({"rounded_road_edges": quantize(edges)})
    return path_vertices(
        round_paths_to_grid(edges.select("identificador", "geometria"))
    ).selectExpr(
        "identificador", "part", "pos", "bigint(x) AS x_mm", "bigint(y) AS y_mm", "z"
    )


def flatten_connectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish connectors in the form used for linking: rounded 2D parts of positive length."""
    db = Database(spark, data_dir, output_dir)
    parts = explode_parts(db.read("connectors"), "geom")
    rounded_parts = quantize(drop_z(parts, "geom"), geometry="geom")
    db.publish({"connector_strokes": drop_degenerate(rounded_parts, "geom")})
    return db.read("connector_strokes").selectExpr(
        "gid", "part", *geo.size_columns("geom")
    )


def merge_road_linework(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise each rounded centreline, road edge and connector path with its source feature."""
    return round_paths_to_grid(
        road_linework(Database(spark, data_dir, output_dir))
    ).selectExpr(
        "layer",
        "feature_id",
        "part",
        "size(path) AS vertex_count",
        f"{geo.path_length('path')} / {MM_PER_METRE} AS length",
        f"{geo.is_closed('path')} AS is_closed",
    )


def node_road_linework(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the linework at intersections and count each segment's source features by layer."""
    network = node_lines(road_linework(Database(spark, data_dir, output_dir)))
    count_columns = {
        "roads": "road_count",
        "road_edges": "edge_count",
        "connectors": "connector_count",
    }
    segments = aggregate_by(
        network.stretches("layer", "feature_id").distinct(),
        _STRETCH,
        *(
            f"int(count_if(layer = '{layer}')) AS {name}"
            for layer, name in count_columns.items()
        ),
    )
    coordinate_exprs = (
        f"{name} / {network.units_per_metre}D AS {name}" for name in _STRETCH
    )
    return segments.selectExpr(*coordinate_exprs, *count_columns.values())


def build_road_faces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Polygonize the road linework, publish the faces with their holes and return their metrics."""
    db = Database(spark, data_dir, output_dir)
    with scratch_scope(spark):
        faces = polygonize(node_lines(road_linework(db)))
        polygons = faces.polygons()
        sort_keys = ["xmin", "ymin", "area", "face_id"]
        row_ids = with_row_id(
            polygons.select(*sort_keys), sort_keys, buckets=faces.buckets
        )
        layer = polygons.join(
            row_ids.select("id", "face_id").hint("merge"), "face_id"
        ).selectExpr(
            "id AS face_id",
            "area",
            "perimeter",
            "size(geom.parts[0]) - 1 AS hole_count",
            "xmin",
            "ymin",
            "geom",
        )
        db.publish({"road_faces": layer})
    return db.read("road_faces").drop("geom")


@releasing_scratch
def dangles_and_cut_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum the lengths of dangles and cut edges (edges that bound no face) per feature."""
    network = node_lines(road_linework(Database(spark, data_dir, output_dir)))
    length_expr = f"{geo.path_length('points')} / {network.units_per_metre}D AS length"
    edge_exprs = ("x1", "y1", "angle1", "is_dangle", length_expr)
    return aggregate_by(
        loose_edges(network).selectExpr("layer", "feature_id", *edge_exprs).distinct(),
        ["layer", "feature_id"],
        "sum(IF(is_dangle, length, 0D)) AS dangle_length",
        "sum(IF(is_dangle, 0D, length)) AS cut_length",
    )


def road_linework(db: Database) -> DataFrame:
    """Union the centrelines, road edges and connectors as ``layer, feature_id, geometria``."""
    return merge_linework(db.read_all(*ROAD_LINEWORK))
