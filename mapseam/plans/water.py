"""Data quality checks for the watercourse layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapseam.frames import star_except, aggregate_by
from mapseam.functions import geometry as geo
from mapseam.model import MM_PER_METRE
from mapseam.operators.contacts import find_segment_intersections
from mapseam.operators.containment import exclude_masked_points
from mapseam.operators.graphs import nearest_sinks, position_key
from mapseam.operators.overlay import covered_lengths
from mapseam.operators.shapes import boundaries, explode_paths, plain_segments
from mapseam.operators.skew import lookup_join
from mapseam.plans.eligibility import eligible_features
from mapseam.sources.database import Database
from mapseam.sources.scratch import releasing_scratch, stage

_TILE_SIZE_MM = 4096 * MM_PER_METRE


def water_area_rings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish water polygon shells and holes as a line layer and return per-ring statistics."""
    db = Database(spark, data_dir, output_dir)
    areas = db.read("water_areas").selectExpr(
        "identificador", "geometria.srid", "geometria"
    )
    line_expr = geo.make_geometry("'LineString'", "srid", "array(array(path))")
    rings = explode_paths(areas).selectExpr(
        "identificador",
        "part",
        "ring",
        "ring > 0 AS is_hole",
        f"{line_expr} AS geometria",
    )
    db.publish({"water_area_rings": rings})
    z_values = f"{geo.vertices('geometria')}.z"
    return db.read("water_area_rings").selectExpr(
        star_except("geometria"),
        *geo.size_columns("geometria"),
        f"array_min({z_values}) AS z_min",
        f"array_max({z_values}) AS z_max",
    )


def water_area_banks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish water area boundaries as multilines with all attributes and return size metrics."""
    db = Database(spark, data_dir, output_dir)
    db.publish({"water_area_banks": boundaries(db.read("water_areas"))})
    return db.read("water_area_banks").selectExpr(
        "identificador",
        "coalesce(array_size(geometria.parts), 0) AS ring_count",
        *geo.size_columns("geometria"),
    )


def uphill_water_axes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = 0.25,
) -> DataFrame:
    """Find water axes that rise more than ``tolerance`` above their running minimum elevation."""
    axes = Database(spark, data_dir, output_dir).read("water_axes")
    rise_expr = "(z - least(s.lowest, z))"
    rise_stats_expr = f"""aggregate(
        path.z,
        struct(0 AS pos, path[0].z AS lowest, 0D AS max_rise, 0 AS worst_pos, 0 AS rising_vertices),
        (s, z) -> struct(
            s.pos + 1,
            least(s.lowest, z),
            greatest(s.max_rise, {rise_expr}),
            IF({rise_expr} > s.max_rise, s.pos, s.worst_pos),
            s.rising_vertices + IF({rise_expr} > {tolerance}D, 1, 0)))"""
    return (
        explode_paths(axes.select("identificador", "geometria"))
        .selectExpr(
            "identificador",
            "part",
            f"inline(array({rise_stats_expr}))",
            "element_at(path, -1).z > path[0].z AS ends_higher",
        )
        .filter("rising_vertices > 0")
        .drop("pos", "lowest")
    )


@releasing_scratch
def water_axis_length_in_areas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the length of each axis within water polygons to check cross-layer consistency."""
    db = Database(spark, data_dir, output_dir)
    axes, areas = db.read_all("water_axes", "water_areas").values()
    return (
        axes.selectExpr("identificador", f"{geo.length('geometria')} AS length")
        .join(covered_lengths(axes, areas), "identificador", "left")
        .selectExpr(
            "identificador",
            "length",
            "least(coalesce(covered_length, 0D), length) AS covered_length",
            "coalesce(area_count, 0) AS area_count",
        )
    )


@releasing_scratch
def water_axis_outlets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trace each axis downstream to its nearest outlet to detect gaps, reversals and cycles."""

    def build_node_key(vertex: str) -> str:
        x, y = (f"bigint({geo.to_millimetres(f'{vertex}.{axis}')})" for axis in "xy")
        return position_key(x, y, _TILE_SIZE_MM)

    source_axes = Database(spark, data_dir, output_dir).read("water_axes")
    edges = source_axes.filter(geo.has_vertices("geometria")).selectExpr(
        "identificador",
        f"{build_node_key(geo.first_vertex('geometria'))} AS node",
        f"{build_node_key(geo.last_vertex('geometria'))} AS via",
    )
    out_degrees = (
        aggregate_by(edges, ["node"], "count(*)").toDF("via", "leaving").hint("merge")
    )
    axes = stage(
        lookup_join(edges, out_degrees, ["via"], "left").selectExpr(
            *edges.columns, "coalesce(leaving, 0) = int(node = via) AS is_outlet"
        )
    )
    routes = nearest_sinks(
        axes.filter("NOT is_outlet").selectExpr("node", "via", "1 AS hops"),
        axes.filter("is_outlet").selectExpr("node", "identificador AS value"),
    )
    return lookup_join(
        axes, routes.withColumnRenamed("node", "via"), ["via"], "left"
    ).selectExpr(
        "identificador",
        "int(IF(is_outlet, 0, hops + 1)) AS hops",
        "IF(is_outlet, identificador, value) AS outlet_id",
    )


@releasing_scratch
def road_water_crossings_without_structure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find ground-level intersections of roads and watercourses that have no mapped structure."""
    db = Database(spark, data_dir, output_dir)
    structures = db.read_all("structures", "roads", "water_axes")["structures"]
    road_segments, axis_segments = (
        plain_segments(eligible_features(db, name), "identificador")
        for name in ("roads", "water_axes")
    )
    intersections = aggregate_by(
        find_segment_intersections(road_segments, axis_segments),
        ["a_identificador", "b_identificador", "x", "y"],
        "bool_and(crosses) AS computed",
    )
    return exclude_masked_points(stage(intersections), structures).selectExpr(
        "a_identificador AS road_id", "b_identificador AS water_axis_id", "x", "y"
    )
