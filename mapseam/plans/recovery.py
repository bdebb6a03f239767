"""Jobs that back up and restore layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mapseam.errors import BackupError
from mapseam.frames import aggregate_by
from mapseam.functions import geometry as geo
from mapseam.model import EDITABLE_LAYERS
from mapseam.operators.relational import union_layers
from mapseam.plans.eligibility import FEATURE_KEYS
from mapseam.plans.snapping import snap_roads_to_contours
from mapseam.plans.stages import build_progress_reset
from mapseam.sources.backups import backup_copies, backup_name, load_backups
from mapseam.sources.database import Database


def backup_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace_backups: bool = False,
) -> DataFrame:
    """Copy every editable layer to ``<name>_bk`` and return backup statistics per lot.

    Nothing is written if any of the backups exists, unless ``replace_backups`` is set.
    """
    db = Database(spark, data_dir, output_dir)
    db.require("lot_id", *EDITABLE_LAYERS)
    backups = backup_copies(db, EDITABLE_LAYERS, replace_backups)
    db.publish(backups)
    features = union_layers(db.read_all(*backups), "lot_id").selectExpr(
        "layer AS backup_name",
        "lot_id",
        "geometria IS NULL AS is_null",
        *geo.size_columns("geometria"),
    )
    return aggregate_by(
        features,
        ["backup_name", "lot_id"],
        "count(*) AS row_count",
        "count_if(is_null) AS null_geometries",
        "sum(vertex_count) AS vertex_count",
        "sum(length) AS length",
    )


def restore_layers(
    spark: SparkSession, data_dir: str, output_dir: str, layers: Sequence[str] = ()
) -> DataFrame:
    """Atomically restore layers from their backups; defaults to every layer that has one.

    The backups are kept. Returns each restored feature with a ``was_changed`` flag indicating
    whether the restore reverted an edit to its vertices.
    """
    db = Database(spark, data_dir, output_dir)
    layers = layers or [
        name for name in EDITABLE_LAYERS if backup_name(name) in db.published
    ]
    if not layers:
        raise BackupError(f"there are no backups in {output_dir}")
    backups = load_backups(db, layers)
    edited = union_layers(db.read_all(*layers)).selectExpr(
        *FEATURE_KEYS, "geometria.parts AS edited"
    )
    db.publish(backups, build_progress_reset(db))
    return (
        union_layers(db.read_all(*layers))
        .join(edited.hint("merge"), list(FEATURE_KEYS), "left")
        .selectExpr(
            "layer",
            "identificador",
            "NOT edited <=> geometria.parts AS was_changed",
            *geo.size_columns("geometria"),
        )
    )


def restore_from_backup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test recovery: snap roads in a working directory, roll back, and list the restored features."""
    working_dir = Database(spark, data_dir, output_dir).output_dir
    snap_roads_to_contours(spark, data_dir, working_dir)
    return restore_layers(spark, data_dir, working_dir, ["roads", "contours"])


def list_versions(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """List each published table's version directories; superseded ones can be deleted."""
    db = Database(spark, data_dir, output_dir)
    rows = [
        (name, *version)
        for name in db.published
        for version in db.versions(name).items()
    ]
    return spark.createDataFrame(
        rows, "table_name string, folder string, is_current boolean"
    )
