"""Snap and link layers stored as catalog tables, and write the results back to the catalog.

Geometry may be the library's struct or extended well-known binary (EWKB), and is written in its
input format. Each table is replaced atomically: it holds either its old rows or its new ones.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from mapseam.errors import BackupError, LayerError
from mapseam.frames import identifier
from mapseam.functions import geometry as geo
from mapseam.functions.text import sql_string_list
from mapseam.model import ROAD_LINEWORK, SNAP_TOLERANCE, SRID, TABLE_NAMES, TABLES
from mapseam.operators.ground import SNAP_FUNCTIONS
from mapseam.operators.linking import road_faces
from mapseam.operators.relational import union_layers
from mapseam.plans.eligibility import HELPER_TABLES, snapping_inputs
from mapseam.sources.backups import backup_name
from mapseam.sources.binary_layers import (
    Measure,
    validate_and_decode_layer,
    encode_layer,
    match_stored_format,
    detect_geometry_format,
)
from mapseam.sources.checks import check_geometries
from mapseam.sources.named_tables import (
    check_replaceable,
    create_schema,
    open_table,
    replace_tables,
)
from mapseam.sources.scratch import scratch_scope, stage_measured

# Property on the contour table that records the current step of an unfinished run.
_METADATA_KEY = "mapseam.snapping"


def snap_tables_in_place(
    spark: SparkSession,
    schema: str,
    layer: str,
    backup_schema: str = "backup",
    backup_location: str | None = None,
    replace_backups: bool = False,
    tolerance: float = SNAP_TOLERANCE,
    tables: Mapping[str, str] = TABLE_NAMES,
) -> DataFrame:
    """Snap one layer of a catalog schema to its contours, and update both tables in place.

    ``tables`` overrides the default table name for each layer. Both tables are first backed up
    to ``<backup_schema>.<table>_bk``; that schema is created if needed, at ``backup_location``
    or in the warehouse. The job fails if backups already exist, unless ``replace_backups`` is
    set. Rerunning an interrupted job resumes it from its backups. Returns
    ``layer, identificador, vertex_count, length`` for both updated tables.
    """
    if layer not in SNAP_FUNCTIONS:
        raise LayerError(
            f"the layer must be one of {', '.join(SNAP_FUNCTIONS)}, not {layer}"
        )
    tables = TABLE_NAMES | dict(tables)
    sources = {name: f"{schema}.{tables[name]}" for name in snapping_inputs([layer])}
    backups = {
        name: f"{backup_schema}.{backup_name(tables[name])}"
        for name in (layer, "contours")
    }
    copy_step, edit_step = (
        f"{step} {layer}, backups in {backup_schema}" for step in ("copy", "edit")
    )
    with scratch_scope(spark):
        inputs = _load_validated_layers(spark, sources)
        check_geometries(inputs, tables=sources)
        check_replaceable(
            spark, *(sources[name] for name in backups), *backups.values()
        )
        pending_step = dict(
            spark.sql(f"SHOW TBLPROPERTIES {sources['contours']}").collect()
        ).get(_METADATA_KEY)
        if pending_step not in (None, copy_step, edit_step):
            raise BackupError(f"a stopped run ({pending_step}) must be finished first")
        if pending_step == edit_step:
            for name, backup_df in _load_validated_layers(spark, backups).items():
                inputs[name] = backup_df.selectExpr(
                    *map(identifier, inputs[name].columns)
                )
        else:
            existing = [
                table for table in backups.values() if spark.catalog.tableExists(table)
            ]
            if existing and not replace_backups and not pending_step:
                raise BackupError(
                    f"backups exist and are not to be replaced: {', '.join(existing)}"
                )
            _note(spark, sources["contours"], copy_step)
            create_schema(spark, backup_schema, backup_location)
            replace_tables(
                spark, {backups[name]: spark.table(sources[name]) for name in backups}
            )
            _note(spark, sources["contours"], edit_step)

        snap_args = (inputs[name] for name in (*backups, *HELPER_TABLES.get(layer, ())))
        result = SNAP_FUNCTIONS[layer](*snap_args, tolerance)
        snapped = {
            sources[layer]: result.features,
            sources["contours"]: result.contours,
        }
        for table, df in snapped.items():
            snapped[table] = match_stored_format(spark.table(table), df, "geometria")
        replace_tables(spark, snapped)
    _note(spark, sources["contours"], None)
    updated = union_layers(
        _load_validated_layers(spark, {name: sources[name] for name in backups}, None)
    )
    return updated.selectExpr("layer", "identificador", *geo.size_columns("geometria"))


def link_named_tables(
    spark: SparkSession,
    schema: str,
    result_schema: str = "linking",
    result_location: str | None = None,
    tables: Mapping[str, str] = TABLE_NAMES,
) -> DataFrame:
    """Link the roads and edges of a catalog schema, and save both results as catalog tables.

    The links, each with its face as ``geom``, overwrite the 'road_links' table in
    ``result_schema``. The original rows of unlinked edges overwrite the 'unlinked_edges' table.
    That schema is created if needed, at ``result_location`` or in the warehouse. ``tables``
    overrides the default table name for each layer or result. The input tables are not
    modified. Returns the links without their faces.
    """
    tables = TABLE_NAMES | dict(tables)
    sources = {name: f"{schema}.{tables[name]}" for name in ROAD_LINEWORK}
    links_table, unlinked_table = (
        f"{result_schema}.{tables[n]}" for n in ("road_links", "unlinked_edges")
    )
    if (
        len(
            {
                table.lower()
                for table in (*sources.values(), links_table, unlinked_table)
            }
        )
        < len(sources) + 2
    ):
        raise LayerError(
            f"{links_table} and {unlinked_table} must differ from each other and from the inputs"
        )
    with scratch_scope(spark):
        layers = _load_validated_layers(spark, sources)
        check_geometries(layers, SRID, sources)
        check_replaceable(spark, links_table, unlinked_table)
        faces = road_faces(**layers)
        stored_edges = spark.table(sources["road_edges"])
        links_df, geometry_format = faces.link_table(), detect_geometry_format(
            stored_edges
        )
        unlinked_df = faces.unlinked(stored_edges)
        create_schema(spark, result_schema, result_location)
        links_df = (
            encode_layer(links_df, "geom", geometry_format)
            if geometry_format
            else links_df
        )
        replace_tables(spark, {links_table: links_df, unlinked_table: unlinked_df})
    return spark.table(links_table).drop("geom")


def _load_validated_layers(
    spark: SparkSession,
    tables: Mapping[str, str],
    measure: Measure | None = stage_measured,
) -> dict[str, DataFrame]:
    return {
        layer: validate_and_decode_layer(
            table, open_table(spark, table), TABLES[layer], measure=measure
        )
        for layer, table in tables.items()
    }


def _note(spark: SparkSession, table: str, step: str | None) -> None:
    if step:
        spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ('{_METADATA_KEY}' = {sql_string_list([step])})"
        )
    else:
        spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES ('{_METADATA_KEY}')")
