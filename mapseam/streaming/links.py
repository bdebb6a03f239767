"""Incrementally update the computed road links without rebuilding every face in every batch.

An edit can only affect the faces that its old or new line touches. Each batch therefore loads
the lines within those faces' bounding boxes and computes their links twice, before and after
the edits. Faces that are incorrect because some of their lines were not loaded are far from
the edits and identical in both runs. The delta is therefore exact, and is added to the
stored counts. Only an edit that borders the exterior face can enclose or open part of it; in
that case the network's outer boundary lines are loaded as well. All lines are spatially
partitioned, so a batch reads only the files that contain the lines it needs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mapseam.frames import run_concurrently, union_all
from mapseam.model import MM_PER_METRE, ROAD_LINEWORK, ROAD_TYPE
from mapseam.operators import grid
from mapseam.operators.linking import PAIR, RoadFaces, faces_of_linework, tag_linework
from mapseam.operators.noding import UNITS_PER_STEP, grid_segments
from mapseam.operators.relational import apply_changes
from mapseam.sources.area_index import (
    by_area,
    changes_by_area,
    fetch_features,
    scan_region,
)
from mapseam.sources.database import Database, Outputs
from mapseam.sources.scratch import stage
from mapseam.streaming.inbox import FILES_PER_BATCH, process_latest_edits, read_edits
from mapseam.streaming.stores import EDITED_ROWS_PER_FILE
from mapseam.streaming.totals import build_aggregate_merge

_LINKS_TABLE = "current_road_links"
# State kept between batches: the edited linework, face bounding boxes and outer boundary lines.
_LINES = "linked_lines"
_SPANS = "linked_face_spans"
_RIM = "linked_rim_lines"
_ROAD_COLUMNS = ("identificador", ROAD_TYPE, "geometria")
_SPAN_COLUMNS = ("xmin", "ymin", "xmax", "ymax")
_LINE_KEYS = ["feature_id", "layer"]
# A road keeps its key when an edit to its type moves it to another layer.
_LINE_KEY_EXPR = "concat_ws(' ', replace(layer, 'other_'), feature_id) AS line"
_TILE_SIZE_MM = 128 * MM_PER_METRE


def stream_relink_edited_roads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    rows_per_file: int = EDITED_ROWS_PER_FILE,
) -> DataFrame:
    """Incrementally update the links between centrelines and edges as road edits arrive.

    Edits are applied on top of the delivered layers. The first batch links the whole network;
    later batches relink only the area around their edits.
    """
    db = Database(spark, data_dir, output_dir)
    roads, edges, connectors = (
        Database(spark, data_dir).read_all(*ROAD_LINEWORK).values()
    )

    def fetch_stored_lines(lines: DataFrame) -> DataFrame:
        return fetch_features(
            spark, *db.folders(_LINES), lines.selectExpr(_LINE_KEY_EXPR)
        ).drop("line")

    def relink_batch(latest_edits: DataFrame) -> Outputs:
        changes = latest_edits.select(*_ROAD_COLUMNS, "deleted")
        if _LINES not in db.published:
            updated_roads = apply_changes(
                roads.select(*_ROAD_COLUMNS), changes, ["identificador"]
            )
            lines = tag_linework(
                stage(updated_roads), road_edges=edges, connectors=connectors
            )
            faces = faces_of_linework(lines)
            keyed_lines = lines.selectExpr("*", _LINE_KEY_EXPR)
            indexed_lines = by_area(
                keyed_lines, key="line", rows_per_file=rows_per_file, updatable=True
            )
            return {
                _LINES: indexed_lines,
                _RIM: faces.faces.rim(*_LINE_KEYS),
                **_build_link_updates(db, faces),
            }
        old_lines = stage(fetch_stored_lines(tag_linework(changes)))
        new_lines, deleted_lines = (
            tag_linework(changes.filter(condition))
            for condition in ("NOT deleted", "deleted")
        )
        boundary_lines = db.read(_RIM)
        nearby_lines = _find_neighbouring_lines(db, old_lines.union(new_lines))

        def build_faces_after_and_before(lines_before: DataFrame) -> list[RoadFaces]:
            lines_after = stage(
                lines_before.join(old_lines, _LINE_KEYS, "left_anti").unionByName(
                    new_lines
                )
            )
            return run_concurrently(
                spark,
                [
                    partial(faces_of_linework, linework)
                    for linework in (lines_after, lines_before)
                ],
            )

        line_changes = new_lines.selectExpr("*", "false AS deleted").union(
            deleted_lines.selectExpr("*", "true")
        )
        outputs = {
            _LINES: changes_by_area(line_changes.selectExpr("*", _LINE_KEY_EXPR))
        }
        if old_lines.join(boundary_lines, _LINE_KEYS, "left_semi").isEmpty():
            faces_after, faces_before = build_faces_after_and_before(nearby_lines)
            if new_lines.join(
                faces_after.faces.rim(*_LINE_KEYS), _LINE_KEYS, "left_semi"
            ).isEmpty():
                return outputs | _build_link_updates(db, faces_after, faces_before)
        distant_boundary_lines = fetch_stored_lines(
            boundary_lines.join(nearby_lines, _LINE_KEYS, "left_anti")
        )
        faces_after, faces_before = build_faces_after_and_before(
            stage(nearby_lines.unionByName(distant_boundary_lines))
        )
        return (
            outputs
            | _build_link_updates(db, faces_after, faces_before)
            | {_RIM: faces_after.faces.rim(*_LINE_KEYS)}
        )

    process_latest_edits(
        db, "links", read_edits(db, files_per_batch), _ROAD_COLUMNS[1:], relink_batch
    )
    return db.read(_LINKS_TABLE).selectExpr(*PAIR, "int(face_count) AS face_count")


def _find_neighbouring_lines(db: Database, edited_lines: DataFrame) -> DataFrame:
    """Return the lines near the edited lines or in the bounding box of a face they may touch."""
    edited_tiles = stage(
        grid.explode_cells(grid_segments(edited_lines), _TILE_SIZE_MM)
        .select("cell")
        .distinct()
    )
    face_spans = (
        _explode_tiles(db.read(_SPANS))
        .join(edited_tiles, "cell", "left_semi")
        .select(*_SPAN_COLUMNS)
        .distinct()
    )
    search_tiles = stage(
        _explode_tiles(face_spans).select("cell").union(edited_tiles).distinct()
    )
    cells_per_side = round(_TILE_SIZE_MM / MM_PER_METRE / grid.CELL_SIZE)
    corner_exprs = (
        f"{index} * {cells_per_side}" for index in grid.cell_indexes("cell")
    )
    region = grid.Region.of_cells(search_tiles, *corner_exprs)
    candidate_lines = stage(
        region.features(scan_region(db.spark, *db.folders(_LINES), region).drop("line"))
    )
    matching_segments = grid.explode_cells(
        grid_segments(candidate_lines), _TILE_SIZE_MM
    ).join(search_tiles, "cell", "left_semi")
    return stage(
        candidate_lines.join(
            matching_segments.select(*_LINE_KEYS).distinct(), _LINE_KEYS, "left_semi"
        )
    )


def _explode_tiles(spans: DataFrame) -> DataFrame:
    return (
        spans.selectExpr("*", "explode(sequence(xmin, xmax)) AS tile_x")
        .selectExpr("*", "explode(sequence(ymin, ymax)) AS tile_y")
        .selectExpr(*_SPAN_COLUMNS, f"{grid.cell_key('tile_x', 'tile_y')} AS cell")
    )


def _build_link_updates(
    db: Database, added: RoadFaces, removed: RoadFaces | None = None
) -> Outputs:
    """Build merges that increment counts for ``added`` faces and decrement them for ``removed``."""
    signed_faces = [(added, 1), *([(removed, -1)] if removed else [])]
    tile_size_units = _TILE_SIZE_MM * UNITS_PER_STEP
    link_deltas = union_all(
        faces.links().selectExpr("*", f"{sign} AS face_count")
        for faces, sign in signed_faces
    )
    span_exprs = [
        f"floor({name} / {tile_size_units}) AS {name}" for name in _SPAN_COLUMNS
    ]
    span_deltas = union_all(
        faces.faces.extents().selectExpr(*span_exprs, f"{sign} AS faces")
        for faces, sign in signed_faces
    )
    return {
        **build_aggregate_merge(
            db,
            _LINKS_TABLE,
            link_deltas,
            PAIR,
            {"face_count": "sum"},
            drop_when="face_count = 0",
        ),
        **build_aggregate_merge(
            db,
            _SPANS,
            span_deltas,
            _SPAN_COLUMNS,
            {"faces": "sum"},
            drop_when="faces = 0",
        ),
    }
