"""Table schemas, geometry type and code lists for a topographic database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Projected coordinate system shared by all layers. Units are metres.
SRID = 5016
# Vertices closer than this to a target are snapped to it, in metres.
SNAP_TOLERANCE = 0.01
# Vertices within this distance of an intersection are treated as coincident with it, in metres.
COINCIDENCE_TOLERANCE = 1e-6
# Road linework is rounded to millimetres before it is polygonized into faces.
MM_PER_METRE = 1000

# Coded attribute columns.
ROAD_LEVEL = "valor_posicao_vertical_transportes"
ROAD_TYPE = "valor_tipo_troco_rodoviario"
WATER_LEVEL = "valor_posicao_vertical"
STRUCTURE_TYPE = "valor_tipo_obra_arte"

# Code values for ground level, the culvert structure type,
# and the road types that are never linked to an edge.
GROUND_LEVEL = "0"
CULVERT_TYPE = "6"
UNLINKED_ROAD_TYPES = ("6", "7")

LINE_KINDS = ("LineString", "MultiLineString")
POLYGON_KINDS = ("Polygon", "MultiPolygon")

# A geometry is an array of parts, a part is an array of paths (a polygon's shell, then its
# holes), and a path is an array of vertices. z is null for 2D geometries.
VERTEX_TYPE = "struct<x:double,y:double,z:double>"
PARTS_TYPE = f"array<array<array<{VERTEX_TYPE}>>>"
GEOMETRY_TYPE = f"struct<kind:string,srid:int,parts:{PARTS_TYPE}>"

# Feature keys are only used for comparison and grouping, so any of these types is accepted.
KEY_TYPES = ("bigint", "int", "string")
TEXT_TYPES = ("string",)
GEOMETRY_COLUMN_TYPES = (GEOMETRY_TYPE,)
INTEGER_TYPES = ("bigint", "int")

# Columns required only by the jobs that read them.
DESCRIPTIVE_COLUMNS = {"lot_id": INTEGER_TYPES, "nome": TEXT_TYPES}
NAMED_LAYERS = ("roads", "water_axes")

# Schema of incoming road edits.
EDIT_COLUMNS = {
    "edit_id": "bigint",
    "identificador": "bigint",
    "edit_kind": "string",
    "edited_at": "timestamp",
    "received_at": "timestamp",
    "editor": "string",
    ROAD_LEVEL: "string",
    ROAD_TYPE: "string",
    "geometria": GEOMETRY_TYPE,
    "lot_id": "bigint",
}


@dataclass(frozen=True)
class TableSpec:
    """Schema requirements for an input table. Columns not listed here are passed through."""

    key: str = "identificador"
    geometry: str | None = "geometria"
    kinds: tuple[str, ...] = LINE_KINDS
    attributes: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def required(self) -> dict[str, tuple[str, ...]]:
        """The accepted types of each required column."""
        geometry_columns = (
            {self.geometry: GEOMETRY_COLUMN_TYPES} if self.geometry else {}
        )
        return {self.key: KEY_TYPES, **geometry_columns, **self.attributes}


TABLES = {
    "contours": TableSpec(),
    "roads": TableSpec(attributes={ROAD_LEVEL: TEXT_TYPES, ROAD_TYPE: TEXT_TYPES}),
    "road_edges": TableSpec(),
    "breaklines": TableSpec(),
    "water_axes": TableSpec(attributes={WATER_LEVEL: TEXT_TYPES}),
    "water_areas": TableSpec(kinds=POLYGON_KINDS),
    "structures": TableSpec(
        kinds=POLYGON_KINDS, attributes={STRUCTURE_TYPE: TEXT_TYPES}
    ),
    "connectors": TableSpec(key="gid", geometry="geom"),
    "road_links": TableSpec(
        key="id",
        geometry=None,
        attributes={"seg_via_rodov_id": KEY_TYPES, "via_rodov_limite_id": KEY_TYPES},
    ),
    "connector_uploads": TableSpec(
        key="upload_id",
        geometry=None,
        attributes={
            "text_format": TEXT_TYPES,
            "srid": ("int", "bigint"),
            "geom_text": TEXT_TYPES,
            "attrs": ("array<struct<label:string,content:string>>",),
        },
    ),
    "road_edits": TableSpec(
        key="edit_id",
        attributes={name: (data_type,) for name, data_type in EDIT_COLUMNS.items()},
    ),
}

# Conventional table name for each layer in a topographic database.
TABLE_NAMES = {
    "contours": "curva_de_nivel",
    "roads": "seg_via_rodov",
    "road_edges": "via_rodov_limite",
    "road_links": "lig_segviarodov_viarodovlimite",
    "breaklines": "linha_de_quebra",
    "water_axes": "curso_de_agua_eixo",
    "water_areas": "curso_de_agua_area",
    "structures": "obra_arte",
    "connectors": "connection_road",
    "unlinked_edges": "limites_nao_ligados",
}

# Suffix appended to a table's name to form the name of its backup.
BACKUP_SUFFIX = "_bk"
# Layers that are snapped to the contours, in the order a full run processes them.
SNAPPED_LAYERS = ("breaklines", "roads", "road_edges", "water_axes", "water_areas")
EDITABLE_LAYERS = ("contours", *SNAPPED_LAYERS)
ALL_LAYERS = (*EDITABLE_LAYERS, "structures")
# Layers whose lines enclose the road faces.
ROAD_LINEWORK = ("roads", "road_edges", "connectors")
