"""Spatially partitioned layers that support region reads and file-level streaming updates."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from mapseam.functions import geometry as geo
from mapseam.operators.grid import Region
from mapseam.sources.area_index import (
    MapWindow,
    by_area,
    changes_by_area,
    compact_layer,
    describe_files,
    is_compact,
    scan_region,
    search_layer,
)
from mapseam.sources.database import Database, Outputs, Patch, Replace
from mapseam.sources.scratch import stage
from mapseam.sources.sorted_files import (
    SORT_KEY_COLUMN,
    SortedFiles,
    range_partition_and_sort,
    with_sort_key,
)
from mapseam.streaming.inbox import (
    EDITED_COLUMNS,
    FILES_PER_BATCH,
    process_latest_edits,
    read_edits,
)

# Tables rewritten by edits use smaller files than read-only tables.
EDITED_ROWS_PER_FILE = 100_000
ROAD_STORE = "roads_by_area"
_UNEDITED_COLUMNS_TABLE = "unedited_road_columns"


def maintain_area_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    window: tuple[float, float, float, float] = (
        300200.0,
        3400200.0,
        300800.0,
        3400800.0,
    ),
    rows_per_file: int = EDITED_ROWS_PER_FILE,
) -> DataFrame:
    """Apply edits to the spatially partitioned road store, then run a bounding box query.

    The first run writes all roads to ``roads_by_area``. Each batch then rewrites only the files
    covering its roads' old and new locations, and commits atomically. Returns every road with
    its last applied ``edit_id``, its bounding box, and whether it is ``found`` in the window
    ``xmin, ymin, xmax, ymax``.
    """
    db = Database(spark, data_dir, output_dir)
    _apply_edits(db, files_per_batch, rows_per_file)
    roads_in_window = search_layer(spark, *db.folders(ROAD_STORE), MapWindow(*window))
    return (
        db.read(ROAD_STORE)
        .selectExpr("identificador", "edit_id", *geo.bounds("geometria"))
        .join(
            roads_in_window.selectExpr("identificador", "true AS found"),
            "identificador",
            "left",
        )
        .fillna({"found": False})
    )


def compact_area_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    rows_per_file: int = EDITED_ROWS_PER_FILE,
) -> DataFrame:
    """Apply pending edits to the spatially partitioned road store and compact its small files.

    Deletes and moves shrink files until a query has to open many to read a few rows. Adjacent
    files that fit in one file are merged; all others are left unchanged. The new version is
    committed atomically, and only if there is something to merge. Returns each file's
    ``first_place`` in the store's sort order, ``row_count``, ``shapeless_count`` and bounding box.
    """
    db = Database(spark, data_dir, output_dir)
    _apply_edits(db, files_per_batch, rows_per_file)
    if not is_compact(spark, *db.folders(ROAD_STORE)):
        db.publish({ROAD_STORE: Patch(partial(compact_layer, spark))})
    return describe_files(spark, *db.folders(ROAD_STORE))


def make_region_reader(db: Database, layer_name: str) -> Callable[[Region], DataFrame]:
    """Return a function that reads a layer, scanning only the files near a given region.

    First publishes the layer as ``<layer_name>_by_area``, unless that table was already built
    from the same source files.
    """
    area_table = f"{layer_name}_by_area"
    source_files = sorted(db.read(layer_name).inputFiles())
    progress_key = f"source of {area_table}"
    digest = sha256(repr(source_files).encode()).hexdigest()
    if not source_files or db.progress.get(progress_key) != digest:
        db.publish({area_table: by_area(db.read(layer_name))}, {progress_key: digest})
    return partial(scan_region, db.spark, *db.folders(area_table))


def _apply_edits(db: Database, files_per_batch: int, rows_per_file: int) -> None:
    """Create the road store if it does not exist, then apply pending edits."""
    edits = read_edits(db, files_per_batch)
    if ROAD_STORE not in db.published:
        roads = db.read("roads").drop("edit_id")
        # Store columns absent from the edits, such as the name, separately so that they can be
        # restored when a later edit undoes a delete.
        static_attrs = range_partition_and_sort(
            with_sort_key(roads.drop(*EDITED_COLUMNS), "identificador")
        )
        initial_roads = roads.selectExpr("*", "bigint(NULL) AS edit_id")
        roads_output = by_area(
            initial_roads, rows_per_file=rows_per_file, updatable=True
        )
        attrs_output = Replace(
            static_attrs, partial(SortedFiles.write, rows_per_file=rows_per_file)
        )
        db.publish({ROAD_STORE: roads_output, _UNEDITED_COLUMNS_TABLE: attrs_output})
    attrs_table = SortedFiles.open(db.spark, *db.folders(_UNEDITED_COLUMNS_TABLE))

    def apply_batch(latest_edits: DataFrame) -> Outputs:
        matched_attrs = attrs_table.lookup(
            with_sort_key(latest_edits, "identificador")
        ).drop(SORT_KEY_COLUMN)
        changes = latest_edits.select(
            "identificador", "edit_id", "deleted", *EDITED_COLUMNS
        )
        return {
            ROAD_STORE: changes_by_area(
                stage(changes.join(matched_attrs, "identificador", "left"))
            )
        }

    process_latest_edits(db, "area_store", edits, EDITED_COLUMNS, apply_batch)
