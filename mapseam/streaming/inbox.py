"""Read the inbox as a stream and publish each micro-batch's results exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from mapseam.errors import LayerError
from mapseam.functions import edit_rules
from mapseam.model import EDIT_COLUMNS, ROAD_LEVEL, ROAD_TYPE
from mapseam.operators.relational import get_latest_records
from mapseam.sources import files
from mapseam.sources.database import Database, Merge, Outputs
from mapseam.sources.scratch import scratch_scope, stage

EDIT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in EDIT_COLUMNS.items())
FILES_PER_BATCH = 10_000
# The road columns that an edit sets.
EDITED_COLUMNS = (ROAD_LEVEL, ROAD_TYPE, "geometria", "lot_id")


def read_edits(db: Database, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Read ``road_edits`` as a stream from a folder, a single file or a catalog table.

    The columns are validated first, unless the source is a folder with no files yet.
    """
    reader = db.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if db.in_dump:
        raise LayerError("a dump receives no edits; give a folder or a catalog schema")
    location = db.delivered("road_edits")
    try:
        db.read("road_edits")
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    if db.in_catalog:
        return reader.table(location).select(*EDIT_COLUMNS)
    if files.is_file(db.spark, location):
        # A streaming file source must be a folder or a glob pattern.
        folder, _, name = location.rpartition("/")
        location = f"{folder}/{{{name}}}"
    return reader.schema(EDIT_SCHEMA).parquet(location)


def deduplicate_edits(edits: DataFrame) -> DataFrame:
    """Deduplicate edits by ``edit_id``, keeping the first to arrive."""
    return edits.dropDuplicates(["edit_id"])


def get_latest_edits(edits: DataFrame, *columns: str) -> DataFrame:
    """Return the latest valid edit per road; on a stream, only for roads in the current batch.

    When streaming, ``columns`` are kept in the state store, so they should be small. If the
    latest edit is a delete, it is kept as a tombstone so an older edit cannot restore the road.
    """
    valid_edits = edits.filter(edit_rules.IS_VALID).selectExpr(
        "identificador",
        *edit_rules.EDIT_ORDER_COLUMNS,
        "edit_kind = 'delete' AS deleted",
        *columns,
    )
    return get_latest_records(
        valid_edits, ["identificador"], edit_rules.EDIT_ORDER_COLUMNS
    )


def process_latest_edits(
    db: Database,
    stream_name: str,
    edits: DataFrame,
    columns: Sequence[str],
    process_batch: Callable[[DataFrame], Outputs],
) -> None:
    """Process each batch's latest edit per road, if it supersedes those of all earlier batches.

    Only the ordering columns of each road's latest edit are kept as state, in a table that is
    committed with the outputs. Geometries are passed through without being stored in it.
    """
    state_table = f"{stream_name}_precedence"
    road_keys = ["identificador"]
    precedence_expr = f"struct({', '.join(edit_rules.EDIT_ORDER_COLUMNS)})"

    def apply_latest_edits(batch_df: DataFrame) -> Outputs:
        latest_edits = get_latest_edits(batch_df, *columns)
        if state_table in db.published:
            previous_state = db.read(state_table).join(batch_df, road_keys, "left_semi")
            latest_edits = latest_edits.join(previous_state, road_keys, "left").filter(
                f"({precedence_expr} <= best) IS NOT true"
            )
        latest_edits = stage(latest_edits.drop("best"))
        state_updates = latest_edits.selectExpr(
            *road_keys, f"{precedence_expr} AS best", "false AS deleted"
        )
        return {
            **process_batch(latest_edits),
            state_table: Merge(state_updates, road_keys),
        }

    process_available_batches(db, stream_name, edits, apply_latest_edits)


def process_available_batches(
    db: Database,
    stream_name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], Outputs],
) -> None:
    """Publish the outputs of ``process_batch`` for every available micro-batch of a stream.

    The batch ID is committed together with the outputs, so a batch that Spark
    replays after a restart is not applied again.
    """
    progress_key = f"stream {stream_name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(db.spark):
            # Even a replayed batch must be fully consumed, or its state is not committed.
            staged_df = stage(batch_df, db.spark)
            if batch_id > db.progress.get(progress_key, -1):
                db.publish(process_batch(staged_df), {progress_key: batch_id})

    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{db.output_dir}/_streams/{stream_name}")
        .trigger(availableNow=True)
        .foreachBatch(publish_batch)
        .start()
    )
    query.awaitTermination()
    if progress_key not in db.progress:
        with scratch_scope(db.spark):
            db.publish(
                process_batch(db.spark.createDataFrame([], stream.schema)),
                {progress_key: -1},
            )
