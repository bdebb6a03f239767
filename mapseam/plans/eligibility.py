"""Select the features that are eligible for snapping to contours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mapseam.operators import ground
from mapseam.operators.containment import exclude_masked_points
from mapseam.operators.relational import union_layers
from mapseam.sources.database import Database
from mapseam.sources.scratch import stage

# Composite key that identifies a feature across layers.
FEATURE_KEYS = ("identificador", "layer")
# Line layers whose eligibility does not depend on other tables.
GROUND_LINE_LAYERS = ("breaklines", "roads", "water_axes")
# Additional tables needed to determine where each layer is snapped.
HELPER_TABLES = {"road_edges": ("road_links", "roads"), "water_areas": ("structures",)}

_FILTERS = {
    "roads": ground.ground_roads,
    "road_edges": ground.ground_edges,
    "water_axes": ground.ground_axes,
}


def snapping_inputs(layers: Sequence[str]) -> list[str]:
    """Return the names of the input tables required to snap the given layers."""
    helper_tables = (table for name in layers for table in HELPER_TABLES.get(name, ()))
    return list(dict.fromkeys(["contours", *layers, *helper_tables]))


def eligible_features(db: Database, layer_name: str) -> DataFrame:
    """Return the rows of a layer that are eligible for snapping."""
    if layer_name not in _FILTERS:
        return db.read(layer_name)
    return _FILTERS[layer_name](
        *db.read_all(layer_name, *HELPER_TABLES.get(layer_name, ())).values()
    )


def union_eligible_features(
    db: Database, layers: Sequence[str], *attributes: str
) -> DataFrame:
    """Union the eligible features of the given layers into one DataFrame."""
    db.read_all(*snapping_inputs(layers))
    return union_layers(
        {name: eligible_features(db, name) for name in layers}, *attributes
    )


def exclude_culvert_crossings(db: Database, crossings: DataFrame) -> DataFrame:
    """Filter out water area crossings masked by a culvert, keeping all other crossings."""
    crossings = stage(crossings)
    culverts = ground.culverts(db.read("structures"))
    water_crossings = exclude_masked_points(
        crossings.filter("layer = 'water_areas'"), culverts
    )
    return (
        crossings.filter("layer != 'water_areas'")
        .unionByName(water_crossings)
        .drop("computed")
    )
