"""Jobs that snap layers so that they share 3D vertices with contours or water banks.

Each contour job validates its inputs, backs up the layers that it edits as ``<name>_bk``, and
publishes the edited layers together. It fails if a backup already exists, unless
``replace_backups`` is set or it is resuming its own interrupted run. The result lists every
vertex of the edited layers: ``layer, identificador, part, ring, pos, x, y, z``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mapseam.errors import LayerError
from mapseam.frames import aggregate_by
from mapseam.model import ROAD_LINEWORK, SNAP_TOLERANCE, SNAPPED_LAYERS, SRID
from mapseam.operators.ground import SNAP_FUNCTIONS
from mapseam.operators.linking import road_faces
from mapseam.operators.proximity import segments_near_points
from mapseam.operators.relational import union_layers
from mapseam.operators.shapes import explode_vertices, plain_segments
from mapseam.operators.snapping import snap_to_points
from mapseam.plans.eligibility import HELPER_TABLES, snapping_inputs
from mapseam.plans.linking import COMPUTED_LINKS, link_outputs
from mapseam.plans.stages import run_stages
from mapseam.sources.backups import backup_copies
from mapseam.sources.checks import check_geometries
from mapseam.sources.database import Database, Outputs


def snap_roads_to_contours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace_backups: bool = False,
    tolerance: float = SNAP_TOLERANCE,
) -> DataFrame:
    """Snap ground-level road centrelines and contours to a shared 3D vertex at each intersection."""
    return snap_layers(
        Database(spark, data_dir, output_dir), ["roads"], replace_backups, tolerance
    )


def snap_road_edges_to_contours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace_backups: bool = False,
    tolerance: float = SNAP_TOLERANCE,
) -> DataFrame:
    """Snap road edges and contours, except edges whose linked roads are all above or below ground."""
    db = Database(spark, data_dir, output_dir)
    return snap_layers(db, ["road_edges"], replace_backups, tolerance)


def snap_breaklines_to_contours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace_backups: bool = False,
    tolerance: float = SNAP_TOLERANCE,
) -> DataFrame:
    """Snap breaklines and contours to a shared 3D vertex at each intersection."""
    db = Database(spark, data_dir, output_dir)
    return snap_layers(db, ["breaklines"], replace_backups, tolerance)


def snap_water_axes_to_contours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace_backups: bool = False,
    tolerance: float = SNAP_TOLERANCE,
) -> DataFrame:
    """Snap ground-level watercourse axes and contours to a shared 3D vertex at each intersection."""
    db = Database(spark, data_dir, output_dir)
    return snap_layers(db, ["water_axes"], replace_backups, tolerance)


def snap_water_areas_to_contours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace_backups: bool = False,
    tolerance: float = SNAP_TOLERANCE,
) -> DataFrame:
    """Snap water polygon rings and contours to shared 3D vertices, except at culverts."""
    db = Database(spark, data_dir, output_dir)
    return snap_layers(db, ["water_areas"], replace_backups, tolerance)


def snap_all_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace_backups: bool = False,
    tolerance: float = SNAP_TOLERANCE,
) -> DataFrame:
    """Snap all five layers sequentially, each to the contours updated by the previous step."""
    db = Database(spark, data_dir, output_dir)
    return snap_layers(db, SNAPPED_LAYERS, replace_backups, tolerance)


def snap_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace_backups: bool = False,
    layers: Sequence[str] = (),
    plain_srid: int = 0,
    tolerance: float = SNAP_TOLERANCE,
) -> DataFrame:
    """Snap the given ``layers`` (water areas by default) of a WKB or WKT export.

    WKB may be raw bytes or hex-encoded. Every geometry must be in SRID 5016; set ``plain_srid``
    if the SRID is not embedded. Backups preserve the original bytes. Edited layers are written
    as little-endian EWKB or as EWKT, matching the input encoding and column type.
    Geometries read with a GeoPackage header are also written with one.
    """
    db = Database(spark, data_dir, output_dir, plain_srid)
    return snap_layers(db, layers or ["water_areas"], replace_backups, tolerance, SRID)


def link_then_snap_road_edges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace_backups: bool = False,
    tolerance: float = SNAP_TOLERANCE,
) -> DataFrame:
    """Derive road links from geometry, then snap road edges based on their linked roads' levels."""
    db = Database(spark, data_dir, output_dir)
    edited_layers = ("road_edges", "contours")
    check_geometries(db.read_all("contours", *ROAD_LINEWORK), SRID)
    stages = {
        "backup": partial(backup_copies, db, edited_layers, replace_backups),
        "link": lambda: link_outputs(db, road_faces(**db.read_all(*ROAD_LINEWORK))),
        "snap": partial(
            _snap_layer, db, "road_edges", (COMPUTED_LINKS, "roads"), tolerance
        ),
    }
    run_stages(db, "link and snap road_edges", stages)
    return explode_vertices(union_layers(db.read_all(*edited_layers)))


def snap_breaklines_to_banks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = SNAP_TOLERANCE,
) -> DataFrame:
    """Snap breaklines digitised along a water bank to the bank's 3D vertices."""
    db = Database(spark, data_dir, output_dir)
    check_geometries(db.read_all("breaklines", "water_areas"))
    breaklines = db.read("breaklines")
    bank_vertices = explode_vertices(db.read("water_areas").select("geometria")).filter(
        "z IS NOT NULL"
    )
    distinct_vertices = aggregate_by(bank_vertices, ["x", "y"], "min(z) AS z")
    candidates = segments_near_points(
        distinct_vertices, plain_segments(breaklines, "identificador"), tolerance
    )
    targets = candidates.filter(f"distance < {tolerance}D")
    db.publish({"breaklines": snap_to_points(breaklines, targets, tolerance=tolerance)})
    return explode_vertices(
        db.read("breaklines").select("identificador", "geometria")
    ).drop("ring")


def snap_layers(
    db: Database,
    layers: Sequence[str],
    replace_backups: bool,
    tolerance: float,
    srid: int | None = None,
) -> DataFrame:
    """Back up the given layers and the contours once, then snap the layers in order."""
    if unknown_layers := set(layers) - SNAP_FUNCTIONS.keys():
        raise LayerError(
            f"a layer must be one of {', '.join(SNAP_FUNCTIONS)}, not {min(unknown_layers)}"
        )
    edited_layers = (*layers, "contours")
    stages = {"backup": partial(backup_copies, db, edited_layers, replace_backups)}
    for name in layers:
        stages[name] = partial(
            _snap_layer, db, name, HELPER_TABLES.get(name, ()), tolerance
        )
    with db.decoding_once():
        check_geometries(db.read_all(*snapping_inputs(layers)), srid)
        run_stages(db, f"snap {' '.join(layers)}", stages)
    return explode_vertices(union_layers(db.read_all(*edited_layers)))


def _snap_layer(
    db: Database, name: str, helpers: Sequence[str], tolerance: float
) -> Outputs:
    result = SNAP_FUNCTIONS[name](
        *db.read_all(name, "contours", *helpers).values(), tolerance
    )
    return {name: result.features, "contours": result.contours}
