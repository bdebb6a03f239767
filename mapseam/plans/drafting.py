"""Generate candidate connector lines that would otherwise be digitised manually."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapseam.frames import aggregate_by
from mapseam.functions import geometry as geo
from mapseam.functions.planar import Segment
from mapseam.model import MM_PER_METRE, ROAD_LINEWORK, SRID
from mapseam.operators.proximity import neighbouring_points
from mapseam.operators.relational import with_row_id
from mapseam.operators.shapes import (
    ascending,
    explode_paths,
    in_millimetres,
    path_ends,
    plain_segments,
)
from mapseam.sources.database import Database
from mapseam.sources.scratch import scratch_scope, stage

_CONNECTOR = Segment.named()


def propose_connectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reach: float = 12.0,
    gap: float = 1.0,
) -> DataFrame:
    """Generate candidate connectors that close road surfaces at junctions and dead ends.

    Each road edge endpoint is connected to the nearest centreline endpoint within ``reach``.
    The connector's ``purpose`` is 'junction' if several roads end there, otherwise 'dead_end'.
    An unconnected centreline endpoint within ``gap`` of another gets a 'gap' connector.
    All candidates are returned. Those not ``already_drawn`` are published as the layer
    ``proposed_connectors``, with IDs above the highest existing connector ``gid``.
    """
    db = Database(spark, data_dir, output_dir)
    roads, edges, connectors = db.read_all(*ROAD_LINEWORK).values()
    existing_segments = in_millimetres(
        plain_segments(connectors, geometry="geom"), *_CONNECTOR
    )
    existing_segments = (
        ascending(existing_segments).selectExpr("*", "true AS is_drawn").distinct()
    )
    (max_gid,) = connectors.selectExpr("coalesce(max(gid), 0)").first()
    endpoints_expr = f"array({geo.vertex('x1', 'y1')}, {geo.vertex('x2', 'y2')})"
    line_expr = geo.make_geometry(
        "'LineString'", SRID, f"array(array({endpoints_expr}))"
    )
    with scratch_scope(spark):
        segments = _build_connector_segments(
            roads, edges, reach * MM_PER_METRE, gap * MM_PER_METRE
        )
        candidates = with_row_id(
            segments.join(existing_segments, list(_CONNECTOR), "left"), _CONNECTOR
        ).selectExpr(
            f"id + {max_gid} AS gid",
            "purpose",
            *(f"{name} / {MM_PER_METRE} AS {name}" for name in _CONNECTOR),
            f"{_CONNECTOR.length} / {MM_PER_METRE} AS length",
            "is_drawn IS true AS already_drawn",
        )
        new_connectors = candidates.filter("NOT already_drawn").selectExpr(
            "gid", "purpose", f"{line_expr} AS geom"
        )
        db.publish(
            {"connector_drafts": candidates, "proposed_connectors": new_connectors}
        )
    return db.read("connector_drafts")


def _build_connector_segments(
    roads: DataFrame, edges: DataFrame, search_radius_mm: float, max_gap_mm: float
) -> DataFrame:
    """Return distinct ``x1, y1, x2, y2, purpose`` segments in millimetres, endpoints ascending."""
    lines = roads.selectExpr("true AS is_road", "geometria").union(
        edges.selectExpr("false", "geometria")
    )
    open_paths = explode_paths(lines).filter(f"NOT {geo.is_closed_on_grid('path')}")
    endpoints = in_millimetres(path_ends(open_paths), "x", "y")
    nodes = stage(aggregate_by(endpoints, ["x", "y"], "count_if(is_road) AS roads"))
    candidate_pairs = neighbouring_points(
        nodes,
        max(search_radius_mm, max_gap_mm),
        "a_roads < 2 AND b_roads > 0 AND (a_x != b_x OR a_y != b_y)",
        cell_size=4 * max(search_radius_mm, max_gap_mm),
    ).filter(f"distance <= IF(a_roads = 0, {search_radius_mm}D, {max_gap_mm}D)")
    nearest_pairs = aggregate_by(
        candidate_pairs,
        ["a_x", "a_y", "a_roads"],
        "min(struct(distance, b_x, b_y, b_roads)) AS hub",
    )
    purpose_expr = """CASE WHEN a_roads > 0 THEN 'gap'
        WHEN hub.b_roads > 1 THEN 'junction' ELSE 'dead_end' END AS purpose"""
    segment = Segment("a_x", "a_y", "hub.b_x", "hub.b_y")
    return ascending(
        nearest_pairs.selectExpr(*segment.columns(), purpose_expr)
    ).distinct()
