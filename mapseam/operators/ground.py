"""Select the ground-level features of each layer and snap them to the contours."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mapseam.frames import aggregate_by
from mapseam.model import (
    CULVERT_TYPE,
    GROUND_LEVEL,
    ROAD_LEVEL,
    SNAP_TOLERANCE,
    STRUCTURE_TYPE,
    WATER_LEVEL,
)
from mapseam.operators.relational import filter_ground_level, linked_attribute
from mapseam.operators.snapping import SnapResult, snap_to_contours
from mapseam.sources.scratch import stage


def snap_roads(
    roads: DataFrame, contours: DataFrame, tolerance: float = SNAP_TOLERANCE
) -> SnapResult:
    """Snap the centrelines that are known to be at ground level."""
    return snap_to_contours(roads, contours, ground_roads(roads), tolerance=tolerance)


def snap_road_edges(
    edges: DataFrame,
    contours: DataFrame,
    links: DataFrame,
    roads: DataFrame,
    tolerance: float = SNAP_TOLERANCE,
) -> SnapResult:
    """Snap road edges, except those linked only to centrelines above or below ground level."""
    return snap_to_contours(
        edges, contours, ground_edges(edges, links, roads), tolerance=tolerance
    )


def snap_breaklines(
    breaklines: DataFrame, contours: DataFrame, tolerance: float = SNAP_TOLERANCE
) -> SnapResult:
    """Snap every breakline, since a break of slope is always at ground level."""
    return snap_to_contours(breaklines, contours, tolerance=tolerance)


def snap_water_axes(
    axes: DataFrame, contours: DataFrame, tolerance: float = SNAP_TOLERANCE
) -> SnapResult:
    """Snap the watercourse axes that are known to be at ground level."""
    return snap_to_contours(axes, contours, ground_axes(axes), tolerance=tolerance)


def snap_water_areas(
    areas: DataFrame,
    contours: DataFrame,
    structures: DataFrame,
    tolerance: float = SNAP_TOLERANCE,
) -> SnapResult:
    """Snap the shells and holes of water polygons, except where they intersect culverts."""
    return snap_to_contours(
        areas, contours, masks=culverts(structures), tolerance=tolerance
    )


SNAP_FUNCTIONS = {
    "roads": snap_roads,
    "road_edges": snap_road_edges,
    "breaklines": snap_breaklines,
    "water_axes": snap_water_axes,
    "water_areas": snap_water_areas,
}


def ground_roads(roads: DataFrame) -> DataFrame:
    """Return the centrelines at ground level."""
    return filter_ground_level(roads, ROAD_LEVEL)


def ground_axes(axes: DataFrame) -> DataFrame:
    """Return the watercourse axes at ground level."""
    return filter_ground_level(axes, WATER_LEVEL)


def ground_edges(edges: DataFrame, links: DataFrame, roads: DataFrame) -> DataFrame:
    """Return the road edges that are unlinked or have a link to a ground or unknown level."""
    excluded_ids = stage(
        count_linked_levels(links, roads)
        .filter("NOT is_snapped")
        .select("identificador")
    )
    return edges.join(excluded_ids, "identificador", "left_anti")


def count_linked_levels(links: DataFrame, roads: DataFrame) -> DataFrame:
    """For each linked edge, count its links to ground, unknown and other levels."""
    return aggregate_by(
        linked_attribute(links, roads, ROAD_LEVEL),
        ["identificador"],
        f"count_if({ROAD_LEVEL} = '{GROUND_LEVEL}') AS ground_links",
        f"count_if({ROAD_LEVEL} IS NULL) AS unknown_links",
        f"count_if({ROAD_LEVEL} != '{GROUND_LEVEL}') AS other_links",
    ).selectExpr("*", "ground_links + unknown_links > 0 AS is_snapped")


def culverts(structures: DataFrame) -> DataFrame:
    """Return the culverts, where water runs below the surface that the contours describe."""
    return structures.filter(f"{STRUCTURE_TYPE} = '{CULVERT_TYPE}'")
