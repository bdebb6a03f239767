"""Streaming jobs that apply road edits to stored layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapseam.frames import identifier
from mapseam.functions import edit_rules
from mapseam.functions import geometry as geo
from mapseam.model import ROAD_LEVEL, ROAD_TYPE, SNAP_TOLERANCE
from mapseam.operators.crossings import crossing_points
from mapseam.operators.grid import Region
from mapseam.operators.shapes import explode_vertices, plain_segments, point_layer
from mapseam.operators.snapping import snap_to_points
from mapseam.sources.database import Append, Database, Merge, Outputs
from mapseam.sources.scratch import stage
from mapseam.streaming.inbox import (
    EDITED_COLUMNS,
    FILES_PER_BATCH,
    process_available_batches,
    process_latest_edits,
    deduplicate_edits,
    read_edits,
)
from mapseam.streaming.stores import make_region_reader


def stream_road_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge inserts, updates and deletes into ``roads``, handling late and duplicate edits.

    Adds an ``edit_id`` column to the stored layer to record the last edit applied to each row.
    """
    db = Database(spark, data_dir, output_dir)
    edits = read_edits(db, files_per_batch)
    if "edit_id" not in db.read("roads").columns:
        db.publish(
            {"roads": db.read("roads").selectExpr("*", "bigint(NULL) AS edit_id")}
        )

    def upsert_batch(latest_edits: DataFrame) -> Outputs:
        # Columns absent from the edits, such as the name, come from the original source road.
        source_roads = db.read_delivered("roads").drop(
            *set(latest_edits.columns) - {"identificador"}
        )
        static_attrs = source_roads.join(latest_edits, "identificador", "left_semi")
        columns = map(identifier, db.read("roads").columns)
        changes = latest_edits.join(static_attrs, "identificador", "left").selectExpr(
            *columns, "deleted"
        )
        return {"roads": Merge(changes, ["identificador"])}

    process_latest_edits(db, "upserts", edits, EDITED_COLUMNS, upsert_batch)
    return db.read("roads").selectExpr(
        "identificador",
        "edit_id",
        ROAD_LEVEL,
        ROAD_TYPE,
        *geo.size_columns("geometria"),
    )


def stream_edit_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append valid edits to ``accepted_edits`` and quarantine invalid ones with a reason."""
    db = Database(spark, data_dir, output_dir)

    def route_batch(edits: DataFrame) -> Outputs:
        return {
            "accepted_edits": Append(edits.filter("reason IS NULL").drop("reason")),
            "quarantined_edits": Append(edits.filter("reason IS NOT NULL")),
        }

    edits_with_reason = deduplicate_edits(read_edits(db, files_per_batch)).selectExpr(
        "*", f"{edit_rules.REJECTION_REASON} AS reason"
    )
    process_available_batches(db, "quarantine", edits_with_reason, route_batch)
    return db.read("quarantined_edits").select("edit_id", "identificador", "reason")


def stream_snap_edited_roads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    tolerance: float = SNAP_TOLERANCE,
) -> DataFrame:
    """Add vertices at contour crossings to ground-level roads as their edits arrive.

    Contours are not modified; their missing vertices are appended to ``pending_contour_points``.
    """
    db = Database(spark, data_dir, output_dir)
    ground_edits = read_edits(db, files_per_batch).filter(
        edit_rules.IS_GROUND_LINE_UPSERT
    )
    read_contours = make_region_reader(db, "contours")

    def snap_batch(edits: DataFrame) -> Outputs:
        edited_region = Region.around(plain_segments(edits))
        contours = read_contours(edited_region)
        crossings = stage(
            crossing_points(edits, contours, ["edit_id"], within=edited_region)
        )
        crossed_contours = contours.selectExpr(
            "identificador AS cdn_identificador", "geometria"
        ).join(
            crossings.select("cdn_identificador").distinct(),
            "cdn_identificador",
            "left_semi",
        )
        join_keys = ["x", "y", "z", "cdn_identificador"]
        missing_vertices = crossings.join(
            explode_vertices(crossed_contours).hint("merge"), join_keys, "left_anti"
        )
        return {
            "snapped_edits": Append(
                snap_to_points(edits, crossings, ["edit_id"], tolerance)
            ),
            "pending_contour_points": Append(
                point_layer(missing_vertices.drop("computed"))
            ),
        }

    process_available_batches(
        db, "snapping", deduplicate_edits(ground_edits), snap_batch
    )
    return explode_vertices(
        db.read("snapped_edits").select("edit_id", "geometria")
    ).drop("ring")
