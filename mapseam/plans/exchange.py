"""Data import and export jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mapseam.frames import union_all
from mapseam.functions import edit_rules
from mapseam.functions import geometry as geo
from mapseam.model import ROAD_LEVEL
from mapseam.operators.relational import get_latest_records, replace_geometry
from mapseam.sources.area_index import MapWindow, by_area, search_layer
from mapseam.sources.database import Database
from mapseam.sources.geojson import as_map_layer, read_features
from mapseam.sources.imports import import_layer, import_uploads
from mapseam.sources.scratch import scratch_scope
from mapseam.sources.vector_files import screen_files


def import_connectors_wkt(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import WKT connector uploads and return the status of each record."""
    return _import_connectors(Database(spark, data_dir, output_dir), "wkt")


def import_connectors_geojson(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import GeoJSON connector uploads and return the status of each record."""
    return _import_connectors(Database(spark, data_dir, output_dir), "geojson")


def load_connector_files(
    spark: SparkSession,
    output_dir: str,
    connectors: Sequence[str] = (),
    geometry: str = "geom",
) -> DataFrame:
    """Validate connector files, load the valid ones and report why the rest were rejected.

    Loaded records overwrite the ``connectors`` layer in the output directory, each with a new
    ``gid`` and its ``source_file``. Validation results are published alongside it as
    ``connector_files`` and returned: ``file``, ``status`` ('loaded', 'wrong_srid' or
    'malformed'), ``reason`` for rejected files, and ``record_count`` for loaded files.
    """
    db = Database(spark, output_dir, output_dir)
    with scratch_scope(spark):
        validation = screen_files(
            spark, connectors, geometry, file_column="source_file"
        )
        db.publish(
            {
                "connectors": import_layer(validation.lines),
                "connector_files": validation.files,
            }
        )
    return db.read("connector_files")


def export_layers_geojson(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export roads and water areas as line-delimited GeoJSON.

    Reads the exported files back and returns a summary of each feature.
    """
    db = Database(spark, data_dir, output_dir)
    layers = db.read_all("roads", "water_areas") | db.require("nome", "roads")
    db.publish(
        {f"{name}_geojson": as_map_layer(layer) for name, layer in layers.items()}
    )
    heights_expr = f"array_compact({geo.vertices('geometria')}.z)"
    return union_all(
        read_features(spark, *db.folders(f"{name}_geojson"), layer.schema).selectExpr(
            f"'{name}' AS layer",
            "identificador",
            "geometria.kind AS geometry_type",
            "coalesce(array_size(flatten(geometria.parts)), 0) AS path_count",
            f"{geo.vertex_count('geometria')} AS vertex_count",
            f"coalesce(array_size({heights_expr}), 0) AS z_count",
            f"{geo.length('geometria')} AS length",
            "nome" if name == "roads" else "string(NULL) AS nome",
        )
        for name, layer in layers.items()
    )


def write_and_search_by_area(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: tuple[float, float, float, float] = (
        300200.0,
        3400200.0,
        300800.0,
        3400800.0,
    ),
) -> DataFrame:
    """Write spatially indexed road edges, then query them by bounding box.

    ``window`` is the bounding box as ``xmin, ymin, xmax, ymax``.
    """
    db = Database(spark, data_dir, output_dir)
    db.publish({"road_edges_by_area": by_area(db.read("road_edges"))})
    matching_edges = search_layer(
        spark, *db.folders("road_edges_by_area"), MapWindow(*window)
    )
    return matching_edges.selectExpr("identificador", *geo.bounds("geometria"))


def update_road_geometries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the latest valid geometry update to each road, leaving other columns unchanged."""
    db = Database(spark, data_dir, output_dir)
    roads, edits = db.read_all("roads", "road_edits").values()
    db.require("nome", "roads")
    valid_updates = edits.filter(f"edit_kind = 'update' AND {edit_rules.IS_VALID}")

    def get_latest_updates(*columns: str) -> DataFrame:
        projected_updates = valid_updates.select(
            "identificador", *edit_rules.EDIT_ORDER_COLUMNS, *columns
        )
        return get_latest_records(
            projected_updates, ["identificador"], edit_rules.EDIT_ORDER_COLUMNS
        )

    db.publish({"roads": replace_geometry(roads, get_latest_updates("geometria"))})
    return (
        db.read("roads")
        .selectExpr("identificador", ROAD_LEVEL, "nome", *geo.size_columns("geometria"))
        .join(get_latest_updates(), "identificador", "left")
        .select(
            "identificador", "edit_id", ROAD_LEVEL, "nome", "vertex_count", "length"
        )
    )


def _import_connectors(db: Database, text_format: str) -> DataFrame:
    loaded_table = f"connectors_from_{text_format}"
    rejected_table = f"rejected_{text_format}_uploads"
    uploads = db.read("connector_uploads").filter(f"text_format = '{text_format}'")
    with scratch_scope(db.spark):
        import_result = import_uploads(uploads)
        db.publish(
            {loaded_table: import_result.lines, rejected_table: import_result.rejected}
        )
    loaded = db.read(loaded_table).selectExpr(
        "upload_id",
        "'loaded' AS status",
        "gid",
        "geom.kind",
        "size(geom.parts) AS part_count",
        f"{geo.vertex_count('geom')} AS vertex_count",
        f"{geo.height('geom')} IS NOT NULL AS has_z",
        f"{geo.length('geom')} AS length",
        "coalesce(array_compact(attrs.label), array()) AS labels",
    )
    rejected = db.read(rejected_table).select("upload_id", "status")
    return loaded.unionByName(rejected, allowMissingColumns=True)
