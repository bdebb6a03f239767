"""Spatial joins between pairs of layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapseam.operators.boxes import bbox_join
from mapseam.operators.overlay import (
    intersects_join,
    polygon_line_join,
    shared_boundary_join,
)
from mapseam.operators.shapes import bounding_boxes
from mapseam.sources.database import Database
from mapseam.sources.scratch import releasing_scratch


def structure_road_box_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return candidate structure-road pairs whose bounding boxes overlap."""
    layers = (
        Database(spark, data_dir, output_dir).read_all("structures", "roads").values()
    )
    bboxes = (
        bounding_boxes(layer.select("identificador", "geometria")) for layer in layers
    )
    return bbox_join(*bboxes).selectExpr(
        "a_identificador AS structure_id",
        "b_identificador AS road_id",
        "least(a_xmax, b_xmax) - greatest(a_xmin, b_xmin) AS overlap_width",
        "least(a_ymax, b_ymax) - greatest(a_ymin, b_ymin) AS overlap_height",
    )


def breakline_contour_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return intersecting breakline-contour pairs, flagging those with a collinear overlap."""
    layers = (
        Database(spark, data_dir, output_dir)
        .read_all("breaklines", "contours")
        .values()
    )
    return intersects_join(*layers).toDF(
        "identificador", "cdn_identificador", "runs_along"
    )


@releasing_scratch
def water_area_contour_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join water polygons to the contours they intersect or fully contain."""
    layers = (
        Database(spark, data_dir, output_dir)
        .read_all("water_areas", "contours")
        .values()
    )
    return polygon_line_join(*layers).toDF(
        "identificador", "cdn_identificador", "meets_boundary"
    )


@releasing_scratch
def bank_breakline_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join water polygons to the breaklines that exactly overlap part of their boundary."""
    layers = (
        Database(spark, data_dir, output_dir)
        .read_all("water_areas", "breaklines")
        .values()
    )
    return shared_boundary_join(*layers).toDF(
        "water_area_id", "breakline_id", "shared_length"
    )
