"""Reports on the manually maintained link table, which determines each road edge's level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapseam.frames import aggregate_by
from mapseam.functions import geometry as geo
from mapseam.model import MM_PER_METRE, ROAD_TYPE, UNLINKED_ROAD_TYPES
from mapseam.operators.ground import count_linked_levels
from mapseam.operators.linking import PAIR
from mapseam.operators.proximity import find_pairs_beyond_distance, segments_near_points
from mapseam.operators.relational import exclude_codes, filter_unlinked
from mapseam.operators.shapes import path_midpoints, plain_segments
from mapseam.operators.skew import lookup_join
from mapseam.sources.database import Database
from mapseam.sources.scratch import releasing_scratch, stage

# Maximum distance in metres between a road edge and its centreline.
MAX_LINK_DISTANCE = 25.0
_TABLES = ("road_links", "roads", "road_edges")


def road_edge_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate road levels to linked edges, flagging snap eligibility and mixed levels."""
    links, roads, edges = (
        Database(spark, data_dir, output_dir).read_all(*_TABLES).values()
    )
    count_cols = ("ground_links", "unknown_links", "other_links")
    return (
        edges.select("identificador")
        .join(count_linked_levels(links, roads), "identificador", "left")
        .selectExpr(
            "identificador",
            *(f"coalesce({name}, 0) AS {name}" for name in count_cols),
            "is_snapped IS NOT false AS is_snapped",
            "(ground_links > 0 AND other_links > 0) IS true AS is_mixed",
        )
    )


def edges_without_stored_link(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the road edges with no row in the link table."""
    db = Database(spark, data_dir, output_dir)
    db.require("lot_id", "road_edges")
    edges, links = db.read_all("road_edges", "road_links").values()
    vertex_counts = edges.selectExpr(
        "identificador", "lot_id", f"{geo.vertex_count('geometria')} AS vertex_count"
    )
    return filter_unlinked(vertex_counts, links)


@releasing_scratch
def stored_link_integrity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reach: float = MAX_LINK_DISTANCE,
) -> DataFrame:
    """List invalid, duplicate and too-distant links, each with the first check that it fails."""
    links, roads, edges = (
        Database(spark, data_dir, output_dir).read_all(*_TABLES).values()
    )
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in PAIR)
    has_geometry = geo.has_vertices("geometria")
    problem_expr = """CASE WHEN road_drawn IS NULL THEN 'unknown_road'
        WHEN edge_drawn IS NULL THEN 'unknown_edge'
        WHEN id > first_id THEN 'repeat'
        WHEN NOT (road_drawn AND edge_drawn) THEN 'no_geometry' END AS problem"""
    non_null_links = links.filter(keys_not_null).select("id", *PAIR)
    checked_links = stage(
        lookup_join(
            non_null_links,
            aggregate_by(non_null_links, PAIR, "min(id) AS first_id"),
            PAIR,
        )
        .join(
            roads.selectExpr("identificador", has_geometry).toDF(PAIR[0], "road_drawn"),
            PAIR[0],
            "left",
        )
        .join(
            edges.selectExpr("identificador", has_geometry).toDF(PAIR[1], "edge_drawn"),
            PAIR[1],
            "left",
        )
        .selectExpr(
            "id",
            f"{PAIR[0]} AS a_identificador",
            f"{PAIR[1]} AS b_identificador",
            problem_expr,
        )
    )
    join_keys = ["a_identificador", "b_identificador"]
    valid_links = checked_links.filter("problem IS NULL")
    distant_links = find_pairs_beyond_distance(
        valid_links.select(*join_keys), roads, edges, reach
    ).join(valid_links, join_keys)
    return (
        links.filter(f"NOT ({keys_not_null})")
        .selectExpr("id", "'null_id' AS problem")
        .union(checked_links.filter("problem IS NOT NULL").select("id", "problem"))
        .unionByName(
            distant_links.selectExpr("id", "'far' AS problem", "distance"),
            allowMissingColumns=True,
        )
    )


@releasing_scratch
def nearest_roads_for_edges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    suggestions: int = 3,
    reach: float = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Suggest the linkable roads nearest to the midpoint of each edge that has no stored link."""
    links, roads, edges = (
        Database(spark, data_dir, output_dir).read_all(*_TABLES).values()
    )
    first_paths = edges.filter(geo.has_vertices("geometria")).selectExpr(
        "identificador", "geometria.parts[0][0] AS path"
    )
    midpoints = stage(
        path_midpoints(filter_unlinked(first_paths, links)).toDF("edge_id", "x", "y")
    )
    segments = plain_segments(
        exclude_codes(roads, ROAD_TYPE, UNLINKED_ROAD_TYPES), "identificador"
    )
    neighbours = segments_near_points(
        midpoints, segments, reach + 1 / MM_PER_METRE, cell_size=4 * reach
    )
    candidates = aggregate_by(
        neighbours.withColumnRenamed("identificador", "road_id"),
        ["edge_id", "road_id"],
        f"bigint({geo.to_millimetres('min(distance)')}) AS distance_mm",
    ).filter(f"distance_mm <= {reach * MM_PER_METRE}D")
    rank_expr = (
        "row_number() OVER (PARTITION BY edge_id ORDER BY distance_mm, road_id) AS nth"
    )
    ranked = candidates.selectExpr("edge_id", rank_expr, "road_id", "distance_mm")
    return ranked.filter(f"nth <= {suggestions}")
