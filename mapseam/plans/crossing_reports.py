"""Reports on feature-contour crossings and the changes that snapping would make."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapseam.frames import star_except, aggregate_by
from mapseam.functions import geometry as geo
from mapseam.functions.text import sql_string_list
from mapseam.model import (
    MM_PER_METRE,
    COINCIDENCE_TOLERANCE,
    SNAP_TOLERANCE,
    SNAPPED_LAYERS,
)
from mapseam.operators.containment import find_containing_masks
from mapseam.operators.crossings import (
    DistinctContours,
    crossing_points,
    with_nearest_vertices,
)
from mapseam.operators.ground import culverts
from mapseam.operators.relational import union_layers
from mapseam.operators.shapes import collect_points, point_layer
from mapseam.operators.skew import lookup_join
from mapseam.operators.snapping import CHANGE_TYPES, plan_contour_edits
from mapseam.plans import eligibility
from mapseam.plans.eligibility import FEATURE_KEYS, GROUND_LINE_LAYERS
from mapseam.sources.database import Database
from mapseam.sources.scratch import releasing_scratch, scratch_scope, stage

SWEPT_TOLERANCES_MM = (1, 5, 10, 20, 50, 100)


def contour_crossing_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the 3D points that snapping would make shared vertices (a dry run)."""
    db = Database(spark, data_dir, output_dir)
    with scratch_scope(spark):
        features = eligibility.union_eligible_features(db, SNAPPED_LAYERS)
        points = _snapping_points(db, features, db.read("contours"))
        db.publish({"crossing_points": point_layer(points)})
    point_expr = geo.first_vertex("geometria")
    return db.read("crossing_points").selectExpr(
        "layer",
        "identificador",
        "cdn_identificador",
        *(f"{point_expr}.{axis} AS {axis}" for axis in "xyz"),
    )


@releasing_scratch
def culvert_masked_crossings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the water area crossings that culverts exclude from snapping.

    Each row includes the number of culverts masking the crossing and their lowest ID.
    """
    db = Database(spark, data_dir, output_dir)
    water_areas, contours, structures = db.read_all(
        "water_areas", "contours", "structures"
    ).values()
    crossings = stage(crossing_points(water_areas, contours))
    join_keys = ["x", "y", "computed"]
    masked_points = aggregate_by(
        find_containing_masks(crossings, culverts(structures)),
        join_keys,
        "int(count(*)) AS culvert_count",
        "min(mask_id) AS culvert_id",
    )
    return lookup_join(crossings, masked_points, join_keys).select(
        "identificador",
        "cdn_identificador",
        "x",
        "y",
        "z",
        "culvert_count",
        "culvert_id",
    )


def crossing_points_per_contour(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate ground-level road crossings per contour, ordered by road and position."""
    db = Database(spark, data_dir, output_dir)
    crossings = crossing_points(
        eligibility.union_eligible_features(db, ["roads"]), db.read("contours")
    )
    multipoints = collect_points(
        crossings,
        ["cdn_identificador"],
        "min(z) AS height",
        "size(collect_set(identificador)) AS road_count",
        "int(count(*)) AS point_count",
        order_by=["identificador"],
    )
    vertices_expr = geo.vertices("geometria")
    return multipoints.selectExpr(
        star_except("geometria"), f"{vertices_expr}.x AS xs", f"{vertices_expr}.y AS ys"
    )


@releasing_scratch
def missing_shared_vertices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return feature-contour pairs that intersect without a shared 3D vertex.

    This is the acceptance test for snapping.
    """
    db = Database(spark, data_dir, output_dir)
    pair_counts = aggregate_by(
        audit_crossings(
            db,
            eligibility.union_eligible_features(db, SNAPPED_LAYERS),
            db.read("contours"),
        ),
        ["layer", "identificador", "cdn_identificador"],
        "int(count(*)) AS crossings",
        "int(count_if(feature_gap IS NULL)) AS missing_in_feature",
        "int(count_if(contour_gap IS NULL)) AS missing_in_contour",
    )
    return pair_counts.filter("missing_in_feature > 0 OR missing_in_contour > 0")


@releasing_scratch
def lot_quality_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count delivered features, crossings and features that need snapping per layer and lot."""
    db = Database(spark, data_dir, output_dir)
    db.require("lot_id", *SNAPPED_LAYERS)
    features = eligibility.union_eligible_features(db, SNAPPED_LAYERS, "lot_id")
    contours = DistinctContours.of(db.read("contours"))
    crossing_counts = aggregate_by(
        contours.weighted(audit_crossings(db, features, contours.rows)),
        [*FEATURE_KEYS, "lot_id"],
        "sum(copies) AS crossings",
        "sum(IF(feature_gap IS NULL OR contour_gap IS NULL, 0, copies)) AS shared",
    )
    all_features = union_layers(db.read_all(*SNAPPED_LAYERS), "lot_id").selectExpr(
        "layer", "lot_id", f"{geo.has_vertices('geometria')} AS is_drawn"
    )
    return aggregate_by(
        all_features.unionByName(crossing_counts, allowMissingColumns=True),
        ["layer", "lot_id"],
        "count(is_drawn) AS features",
        "count_if(NOT is_drawn) AS no_geometry",
        "coalesce(sum(crossings), 0) AS crossings",
        "coalesce(sum(shared), 0) AS shared_crossings",
        "count_if(shared < crossings) AS features_to_fix",
    )


@releasing_scratch
def snap_change_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = SNAP_TOLERANCE,
) -> DataFrame:
    """Count the vertices per feature that road snapping would insert, move or adjust in height."""
    db = Database(spark, data_dir, output_dir)
    roads = eligibility.union_eligible_features(db, ["roads"])
    return aggregate_by(
        plan_contour_edits(roads, db.read("contours"), tolerance=tolerance),
        ["identificador", "is_contour"],
        *(
            f"int(count_if(change = '{change_type}')) AS {change_type}"
            for change_type in CHANGE_TYPES
        ),
    ).selectExpr(
        "IF(is_contour, 'contours', 'roads') AS layer", "identificador", *CHANGE_TYPES
    )


def snap_tolerance_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the crossings that would reuse an existing vertex, per layer and snap tolerance."""
    db = Database(spark, data_dir, output_dir)
    lines = eligibility.union_eligible_features(db, GROUND_LINE_LAYERS)
    contours = DistinctContours.of(db.read("contours"))
    search_radius = max(SWEPT_TOLERANCES_MM) / MM_PER_METRE
    crossings = crossing_points(lines, contours.rows, FEATURE_KEYS)
    vertex_distances = contours.weighted(
        with_nearest_vertices(crossings, lines, contours.rows, search_radius)
    )
    layer_defaults = spark.sql(
        f"SELECT explode(array({sql_string_list(GROUND_LINE_LAYERS)})) AS layer, 0L AS copies"
    )
    sweep_sql = ", ".join(
        f"""struct({mm} AS tolerance_mm, sum(copies) AS crossings,
            sum(IF(feature_gap < {mm / MM_PER_METRE}D, copies, 0)) AS near_feature_vertex,
            sum(IF(contour_gap < {mm / MM_PER_METRE}D, copies, 0)) AS near_contour_vertex)"""
        for mm in SWEPT_TOLERANCES_MM
    )
    padded_distances = vertex_distances.unionByName(
        layer_defaults, allowMissingColumns=True
    )
    layer_counts = aggregate_by(
        padded_distances, ["layer"], f"array({sweep_sql}) AS sweep"
    )
    return layer_counts.selectExpr("layer", "inline(sweep)")


def audit_crossings(
    db: Database, features: DataFrame, contours: DataFrame
) -> DataFrame:
    """Return the snapping points with their distances to matching feature and contour vertices.

    ``feature_gap`` or ``contour_gap`` is null when that line has no matching 3D vertex.
    """
    points = _snapping_points(db, features, contours)
    return with_nearest_vertices(
        points, features, contours, COINCIDENCE_TOLERANCE, same_height=True
    )


def _snapping_points(
    db: Database, features: DataFrame, contours: DataFrame
) -> DataFrame:
    keys = [name for name in features.columns if name != "geometria"]
    return eligibility.exclude_culvert_crossings(
        db, crossing_points(features, contours, keys)
    )
