"""Data quality reports for road faces and the links derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapseam.frames import aggregate_by
from mapseam.functions import geometry as geo
from mapseam.model import MM_PER_METRE, ROAD_LINEWORK, ROAD_TYPE, UNLINKED_ROAD_TYPES
from mapseam.operators.faces import polygonize
from mapseam.operators.linking import road_faces
from mapseam.operators.noding import merge_linework, node_lines
from mapseam.operators.relational import exclude_codes
from mapseam.operators.shapes import explode_paths
from mapseam.operators.skew import lookup_join
from mapseam.sources.database import Database
from mapseam.sources.scratch import releasing_scratch


@releasing_scratch
def unlinked_edge_reasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each road edge that is not linked to a centreline, with a reason code.

    The reason is 'no_line' (missing or degenerate geometry), 'no_face' (borders no face),
    'excluded_road' (its faces border only excluded roads) or 'no_road' (they border no road).
    """
    layers = Database(spark, data_dir, output_dir).read_all(*ROAD_LINEWORK)
    faces = road_faces(**layers, outlines=False)
    faces_with_roads = aggregate_by(
        faces.borders.filter("layer != 'road_edges'"),
        ["face_id"],
        "bool_or(layer = 'roads') AS is_linked",
    )
    edge_link_status = aggregate_by(
        lookup_join(faces.edges(), faces_with_roads, ["face_id"], "left"),
        ["via_rodov_limite_id"],
        "int(count(*))",
        "bool_or(is_linked)",
    ).toDF("identificador", "face_count", "is_linked")
    has_line_expr = f"exists(flatten(geometria.parts), path -> NOT {geo.is_degenerate_on_grid('path')})"
    reason_expr = """CASE WHEN has_line IS NOT true THEN 'no_line'
        WHEN face_count IS NULL THEN 'no_face'
        WHEN is_linked IS NULL THEN 'no_road' ELSE 'excluded_road' END AS reason"""
    return (
        layers["road_edges"]
        .selectExpr("identificador", f"{has_line_expr} AS has_line")
        .join(edge_link_status, "identificador", "left")
        .filter("is_linked IS NOT true")
        .selectExpr(
            "identificador", reason_expr, "coalesce(face_count, 0) AS face_count"
        )
    )


@releasing_scratch
def ambiguous_road_faces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return faces that link road edges to multiple centrelines.

    These suggest a missing connector or road edge.
    """
    faces = road_faces(**Database(spark, data_dir, output_dir).read_all(*ROAD_LINEWORK))
    features_by_face = aggregate_by(
        faces.borders,
        ["face_id"],
        "sort_array(collect_list(feature_id) FILTER (WHERE layer = 'roads')) AS road_ids",
        "sort_array(collect_list(feature_id) FILTER (WHERE layer = 'road_edges')) AS edge_ids",
    )
    return (
        features_by_face.filter("size(road_ids) > 1 AND size(edge_ids) > 0")
        .join(faces.faces.measures(), "face_id")
        .select("road_ids", "edge_ids", "area")
    )


@releasing_scratch
def unused_connectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return connector parts that border no face and therefore need to be redrawn."""
    lines = merge_linework(
        Database(spark, data_dir, output_dir).read_all(*ROAD_LINEWORK)
    )
    border_parts = polygonize(node_lines(lines), outlines=False).borders(
        "layer", "feature_id", "part"
    )
    return (
        explode_paths(lines.filter("layer = 'connectors'"))
        .join(
            border_parts.filter("layer = 'connectors'"),
            ["feature_id", "part"],
            "left_anti",
        )
        .selectExpr("feature_id AS gid", "part", f"{_rounded_length('path')} AS length")
    )


@releasing_scratch
def road_surface_widths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the surface area and mean width of each linkable road.

    Helps detect missing road edges and faces that extend beyond the road surface.
    """
    layers = Database(spark, data_dir, output_dir).read_all(*ROAD_LINEWORK)
    faces = road_faces(**layers)
    road_keys = ["seg_via_rodov_id"]
    faces_with_edges = faces.faces.measures().join(
        faces.edges().select("face_id").distinct(), "face_id"
    )
    surfaces = aggregate_by(
        lookup_join(faces.roads(), faces_with_edges, ["face_id"]),
        road_keys,
        "int(count(*)) AS faces",
        "sum(area) AS area",
    )
    edge_counts = faces.edge_counts()
    length_expr = f"aggregate(flatten(geometria.parts), 0D, (sum, p) -> sum + {_rounded_length('p')})"
    return (
        exclude_codes(layers["roads"], ROAD_TYPE, UNLINKED_ROAD_TYPES)
        .selectExpr("identificador AS seg_via_rodov_id", f"{length_expr} AS length")
        .join(surfaces, road_keys, "left")
        .join(edge_counts, road_keys, "left")
        .selectExpr(
            "seg_via_rodov_id AS identificador",
            "coalesce(faces, 0) AS face_count",
            "coalesce(edges, 0) AS edge_count",
            "coalesce(area, 0D) AS surface_area",
            "try_divide(coalesce(area, 0D), length) AS mean_width",
        )
    )


def _rounded_length(path: str) -> str:
    length_mm_expr = geo.let(
        "_mm", geo.snap_path_to_grid(path, MM_PER_METRE), geo.path_length("_mm")
    )
    return f"{length_mm_expr} / {MM_PER_METRE}"
