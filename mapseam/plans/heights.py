"""Reports that validate line heights against contours and for internal consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapseam.frames import star_except, aggregate_by
from mapseam.functions import geometry as geo
from mapseam.operators.crossings import (
    height_errors,
    path_profiles,
    weighted_height_errors,
)
from mapseam.operators.quantiles import quantile, quantile_summaries
from mapseam.operators.relational import union_layers
from mapseam.operators.shapes import explode_paths, in_millimetres, path_ends
from mapseam.plans.eligibility import (
    FEATURE_KEYS,
    GROUND_LINE_LAYERS,
    union_eligible_features,
)
from mapseam.sources.database import Database

# Maximum allowed height difference between a line and a contour it crosses, in metres.
HEIGHT_TOLERANCE = 1.0


def crossing_height_mismatch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = HEIGHT_TOLERANCE,
) -> DataFrame:
    """Find line-contour pairs whose heights differ by more than ``tolerance`` at a crossing.

    Snapping these crossings would introduce height spikes.
    """
    db = Database(spark, data_dir, output_dir)
    errors = height_errors(
        union_eligible_features(db, GROUND_LINE_LAYERS),
        db.read("contours"),
        FEATURE_KEYS,
    )
    return aggregate_by(
        errors.filter(f"abs(error) > {tolerance}D"),
        ["layer", "identificador", "cdn_identificador"],
        "min(z) AS height",
        "max(abs(error)) AS worst_error",
        "int(count(*)) AS bad_crossings",
    )


def approx_height_error_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate quantiles of the absolute height error at contour crossings, per layer and lot."""
    db = Database(spark, data_dir, output_dir)
    db.require("lot_id", *GROUND_LINE_LAYERS)
    lines = union_eligible_features(db, GROUND_LINE_LAYERS, "lot_id")
    errors = weighted_height_errors(
        lines, db.read("contours"), FEATURE_KEYS, carry=["lot_id"]
    )
    return quantile_summaries(
        errors, ["layer", "lot_id"], "abs(error)", "copies"
    ).selectExpr(
        "layer",
        "lot_id",
        "total AS crossings",
        *(
            f"{quantile(percentile / 100)} AS p{percentile}"
            for percentile in (50, 90, 99)
        ),
    )


def junction_height_mismatch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = 0.25,
) -> DataFrame:
    """Find junctions where centreline endpoint heights differ by more than ``tolerance``."""
    roads = Database(spark, data_dir, output_dir).read("roads")
    endpoints = path_ends(explode_paths(roads.select("identificador", "geometria")))
    junctions = aggregate_by(
        in_millimetres(endpoints.filter("z IS NOT NULL"), "x", "y", cast="bigint"),
        ["x", "y"],
        "int(count(DISTINCT identificador)) AS road_count",
        "min(z) AS z_min",
        "max(z) AS z_max",
        "min(struct(-z, identificador)).identificador AS highest_road_id",
    ).withColumnsRenamed({"x": "x_mm", "y": "y_mm"})
    return junctions.filter(f"road_count > 1 AND z_max - z_min > {tolerance}D")


def height_spikes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    jump: float = 10.0,
) -> DataFrame:
    """Find vertices that are more than ``jump`` metres above or below both neighbours."""
    db = Database(spark, data_dir, output_dir)
    lines = union_layers(db.read_all("roads", "road_edges", "breaklines", "water_axes"))
    z_slices_sql = ", ".join(
        f"slice(path.z, {start}, size(path))" for start in (1, 2, 3)
    )
    height_triples = (
        explode_paths(lines)
        .selectExpr(
            "layer", "identificador", "part", f"posexplode(arrays_zip({z_slices_sql}))"
        )
        .selectExpr("layer", "identificador", "part", "pos + 1", "col.*")
        .toDF("layer", "identificador", "part", "pos", "previous", "z", "next")
    )
    return height_triples.filter(
        f"(z - previous > {jump}D AND z - next > {jump}D)"
        f" OR (previous - z > {jump}D AND next - z > {jump}D)"
    ).selectExpr(
        star_except("previous", "next"), "(previous + next) / 2 AS suggested_z"
    )


def drape_flat_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interpolate vertex heights for 2D lines from the contours they cross."""
    db = Database(spark, data_dir, output_dir)
    lines_2d = union_eligible_features(db, GROUND_LINE_LAYERS).filter(
        f"{geo.height('geometria')} IS NULL"
    )
    crossing_window_sql = """(IF(height IS NULL, NULL, struct(station, height))) IGNORE NULLS
        OVER (PARTITION BY identificador, layer, part ORDER BY station, pos, height)"""
    slope_expr = (
        "try_divide(ahead.height - behind.height, ahead.station - behind.station)"
    )
    interpolated_z_expr = f"behind.height + (station - behind.station) * {slope_expr}"
    return (
        path_profiles(lines_2d, db.read("contours"), FEATURE_KEYS)
        .selectExpr(
            "*",
            f"lag{crossing_window_sql} AS behind",
            f"lead{crossing_window_sql} AS ahead",
        )
        .filter("pos IS NOT NULL")
        .selectExpr(
            "layer",
            "identificador",
            "part",
            "pos",
            f"coalesce({interpolated_z_expr}, behind.height, ahead.height) AS z",
        )
    )


def split_roads_at_contours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split ground-level roads at contours and return the length and gradient of each section."""
    db = Database(spark, data_dir, output_dir)
    profiles = path_profiles(
        union_eligible_features(db, ["roads"]), db.read("contours"), ["identificador"]
    )
    path_keys = ["identificador", "part"]
    window_sql = f"OVER (PARTITION BY {', '.join(path_keys)} ORDER BY station)"
    stations = aggregate_by(profiles, [*path_keys, "station"], "min(height) AS height")
    split_points = stations.selectExpr(
        "*", f"lead(station) {window_sql} IS NULL AS is_end"
    ).filter("station = 0 OR is_end OR height IS NOT NULL")
    sections = split_points.selectExpr(
        *path_keys,
        f"row_number() {window_sql} - 1 AS piece",
        f"lead(station) {window_sql} - station AS length",
        "height AS start_height",
        f"lead(height) {window_sql} AS end_height",
    )
    return sections.filter("length > 0").selectExpr(
        "*", "(end_height - start_height) / length AS gradient"
    )
