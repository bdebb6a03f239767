"""Streaming monitors for stale links, stale tiles and height errors caused by incoming edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapseam.frames import aggregate_by
from mapseam.functions import edit_rules
from mapseam.functions import geometry as geo
from mapseam.model import ROAD_LEVEL
from mapseam.operators.crossings import height_errors
from mapseam.operators.grid import Region
from mapseam.operators.shapes import plain_segments
from mapseam.plans.heights import HEIGHT_TOLERANCE
from mapseam.sources.database import Database, Merge, Outputs
from mapseam.sources.scratch import stage
from mapseam.streaming.inbox import (
    FILES_PER_BATCH,
    process_available_batches,
    deduplicate_edits,
    read_edits,
    get_latest_edits,
)
from mapseam.streaming.stores import make_region_reader
from mapseam.streaming.totals import build_aggregate_merge

_TILE_KEYS = ["tile_x", "tile_y"]


def stream_stale_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Flag stored links whose delivered road was deleted or moved to another level by an edit.

    A flag is cleared when a newer edit reverts the change that caused it.
    """
    db = Database(spark, data_dir, output_dir)
    links = db.read("road_links").selectExpr(
        "id", "via_rodov_limite_id", "seg_via_rodov_id AS identificador"
    )
    stored_levels = db.read_delivered("roads").selectExpr(
        "identificador", f"{ROAD_LEVEL} AS stored_level"
    )
    reason_expr = f"""CASE WHEN deleted THEN 'road_deleted'
        WHEN NOT {ROAD_LEVEL} <=> stored_level THEN 'level_changed' END AS reason"""

    def flag_stale_links(latest_edits: DataFrame) -> Outputs:
        flags = (
            latest_edits.join(stored_levels, "identificador")
            .join(links, "identificador")
            .selectExpr("id", "via_rodov_limite_id", "edit_id", reason_expr)
        )
        return {
            "stale_links": Merge(
                flags.selectExpr("*", "reason IS NULL AS deleted"), ["id"]
            )
        }

    process_available_batches(
        db,
        "stale_links",
        get_latest_edits(read_edits(db, files_per_batch), ROAD_LEVEL),
        flag_stale_links,
    )
    return db.read("stale_links")


def stream_stale_tiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    tile_size: float = 250.0,
) -> DataFrame:
    """Track the map tiles that overlap the new or delivered bounding box of each edited road."""
    db = Database(spark, data_dir, output_dir)
    span_expr = _tile_span("geometria", tile_size)
    delivered_roads = db.read_delivered("roads")

    def update_stale_tiles(edits: DataFrame) -> Outputs:
        old_spans = delivered_roads.join(
            edits, "identificador", "left_semi"
        ).selectExpr("identificador", f"{span_expr} AS old")
        tile_road_keys = [*_TILE_KEYS, "identificador"]
        tile_road_stats = stage(
            aggregate_by(
                _find_affected_tiles(edits.join(old_spans, "identificador", "left")),
                tile_road_keys,
                "sum(edit_count) AS edit_count",
                "max(edited_at) AS last_edited_at",
            )
        )
        tile_roads = tile_road_stats.select(*tile_road_keys)
        new_tile_roads = tile_roads.join(
            db.read_or_empty("stale_tile_roads", tile_roads),
            tile_road_keys,
            "left_anti",
        )
        deltas = tile_road_stats.unionByName(
            new_tile_roads.selectExpr("*", "1L AS road_count"), allowMissingColumns=True
        )
        aggregates = {"edit_count": "sum", "road_count": "sum", "last_edited_at": "max"}
        return {
            "stale_tile_roads": Merge(
                new_tile_roads.selectExpr("*", "false AS deleted"), tile_road_keys
            ),
            **build_aggregate_merge(db, "stale_tiles", deltas, _TILE_KEYS, aggregates),
        }

    valid_edits = read_edits(db, files_per_batch).filter(edit_rules.IS_VALID)
    edits_with_spans = valid_edits.selectExpr(
        "edit_id",
        "identificador",
        "edited_at",
        f"IF(edit_kind = 'delete', NULL, {span_expr}) AS new",
    )
    process_available_batches(
        db, "stale_tiles", deduplicate_edits(edits_with_spans), update_stale_tiles
    )
    return db.read("stale_tiles")


def stream_daily_height_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    tolerance: float = HEIGHT_TOLERANCE,
) -> DataFrame:
    """Count the incoming lines whose height deviates from the contours, per UTC day and lot."""
    db = Database(spark, data_dir, output_dir)
    group_keys = ["edit_day", "lot_id"]
    edit_stream = read_edits(db, files_per_batch)
    read_contours = make_region_reader(db, "contours")

    def count_height_errors(edits: DataFrame) -> Outputs:
        edited_region = Region.around(plain_segments(edits))
        errors = height_errors(
            edits,
            read_contours(edited_region),
            ["edit_id"],
            group_keys,
            within=edited_region,
        )
        crossing_stats = aggregate_by(
            errors,
            ["edit_id", *group_keys],
            "0L AS edits",
            "count(*) AS crossings",
            f"bigint(max(abs(error)) > {tolerance}D) AS bad_edits",
        )
        deltas = crossing_stats.union(
            edits.selectExpr("edit_id", *group_keys, "1L", "0L", "0L")
        )
        aggregates = dict.fromkeys(("edits", "crossings", "bad_edits"), "sum")
        return build_aggregate_merge(
            db, "daily_height_errors", deltas, group_keys, aggregates
        )

    utc_day_expr = (
        "date_from_unix_date(int(floor(unix_seconds(edited_at) / 86400))) AS edit_day"
    )
    lines = (
        edit_stream.filter(edit_rules.IS_GROUND_LINE_UPSERT)
        .filter(f"edited_at IS NOT NULL AND {geo.height('geometria')} IS NOT NULL")
        .selectExpr("edit_id", utc_day_expr, "lot_id", "geometria")
    )
    process_available_batches(
        db, "height_errors", deduplicate_edits(lines), count_height_errors
    )
    return db.read("daily_height_errors")


def _tile_span(geometry: str, tile_size: float) -> str:
    """Build SQL for a geometry's min and max tile on each axis, all null if it has no vertices."""
    bounds_sql = ", ".join(
        f"floor(array_{bound}({geo.vertices(geometry)}.{axis}) / {tile_size}D) AS {axis}{bound}"
        for axis in "xy"
        for bound in ("min", "max")
    )
    return f"struct({bounds_sql})"


def _find_affected_tiles(edits: DataFrame) -> DataFrame:
    """Return the tiles in each ``old`` and ``new`` span, counting each edit once per tile.

    All edits to a road share its old span, so they are aggregated before it is exploded.
    """

    def explode_tiles(df: DataFrame, span_column: str) -> DataFrame:
        for axis in "xy":
            explode_expr = f"explode(sequence({span_column}.{axis}min, {span_column}.{axis}max)) AS tile_{axis}"
            df = df.selectExpr("*", explode_expr)
        return df

    aggregates = ("count(*) AS edit_count", "max(edited_at) AS edited_at")
    old_tiles = explode_tiles(
        aggregate_by(edits, ["identificador", "old"], *aggregates), "old"
    )
    new_tiles = explode_tiles(
        aggregate_by(edits, ["identificador", "old", "new"], *aggregates), "new"
    )
    in_old_span = (
        "tile_x BETWEEN old.xmin AND old.xmax AND tile_y BETWEEN old.ymin AND old.ymax"
    )
    return old_tiles.unionByName(
        new_tiles.filter(f"({in_old_span}) IS NOT true").drop("new")
    )
