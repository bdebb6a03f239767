"""Intermediate tables in the cluster's shared checkpoint folder.

A staged table truncates lineage, survives executor loss, and gives Spark accurate size statistics
for join planning. Staging with a ``BucketSpec`` also preserves partitioning and sort order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, wraps
from tempfile import TemporaryDirectory
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import expr

from mapseam.errors import StorageError
from mapseam.frames import identifier
from mapseam.sources import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
# The minimum row count that justifies a separate task, the target maximum rows per task, and
# Spark's limit on the number of buckets.
_FEW_ROWS = 20_000
_MANY_ROWS = 4_000_000
_MAX_BUCKETS = 100_000
_TASKS_PER_CORE = 4
# Coordinates compress much better with this codec than with Spark's default.
COMPRESSION = "zstd"


class BucketSpec(NamedTuple):
    """The key and bucket count of a hash partitioning that is preserved across staging.

    Tables staged with the same spec can be joined and grouped by that key without another
    shuffle or sort. Heavily skewed keys must be excluded.
    """

    key: str | tuple[str, ...]
    count: int

    @classmethod
    def sized(
        cls, spark: SparkSession, key: str | tuple[str, ...], rows: int
    ) -> BucketSpec:
        """Return a spec whose bucket count suits the estimated row count."""
        parallelism = min(rows // _FEW_ROWS, spark.sparkContext.defaultParallelism)
        return cls(key, min(max(parallelism, rows // _MANY_ROWS, 2), _MAX_BUCKETS))

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key,) if isinstance(self.key, str) else self.key

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows so that each partition holds one bucket."""
        return rows.repartition(self.count, *self.columns)

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Stage rows into buckets without a shuffle, so they are written to disk only once.

        Each task writes a file to every bucket, so the input is coalesced to a few tasks per core.
        """
        max_tasks = _TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
        return self.stage(rows.coalesce(max_tasks))

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage rows that are already partitioned by bucket, as one sorted file per bucket.

        Spark only reads bucketing metadata from a catalog, so the files are registered as a table
        in the schema set by ``mapseam.scratch.schema`` just long enough to open them.
        """
        spark = rows.sparkSession
        schema = spark.conf.get("mapseam.scratch.schema", "spark_catalog.default")
        table_name = f"{schema}.mapseam_staged_{uuid4().hex}"
        # Without this, a scan does not report that the files are sorted.
        spark.conf.set("spark.sql.legacy.bucketedTableScan.outputOrdering", "true")
        writer = (
            _create_writer(rows)
            .bucketBy(self.count, *self.columns)
            .sortBy(*self.columns)
        )
        writer.saveAsTable(table_name, "parquet", path=scratch_folder(spark))
        try:
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session in local mode may leave it unset. It gets a temporary folder, which
    is removed when the program ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise StorageError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{_local_temp_folder().name}"


def new_checkpoint_subfolder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint folder, with the application ID in its name."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_folder(spark)}/mapseam-{label}-{app_id}-{uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application ends."""
    parent = _scope.get()
    if not parent:
        parent = new_checkpoint_subfolder(spark, "staged")
        fs, path = files.resolve_path(spark, parent)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
    return f"{parent}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block when it exits, even on failure."""
    scope_folder = new_checkpoint_subfolder(spark, "scratch")
    token = _scope.set(scope_folder)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, path = files.resolve_path(spark, scope_folder)
        fs.delete(path, True)


def releasing_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to stage its result and then delete its intermediate staged tables.

    The function's first argument must be a SparkSession or a DataFrame.
    """

    @wraps(job)
    def wrapper(
        spark_or_df: SparkSession | DataFrame, /, *args: Any, **kwargs: Any
    ) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope(getattr(spark_or_df, "sparkSession", spark_or_df)):
            return outer_context.run(stage, job(spark_or_df, *args, **kwargs))

    return wrapper


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the rows to a ``scratch_folder`` and read them back, by default in their session."""
    spark = spark or rows.sparkSession
    staging_folder = scratch_folder(spark)
    _create_writer(rows).parquet(staging_folder, mode="append")
    return spark.read.schema(rows.schema).parquet(staging_folder)


def stage_measured(
    rows: DataFrame, aggregate: str = "count(*)"
) -> tuple[DataFrame, Any]:
    """Stage the rows and return them with an aggregate observed during the write."""
    observation = Observation()
    staged_df = stage(rows.observe(observation, expr(f"{aggregate} AS value")))
    return staged_df, observation.get["value"]


def measured(rows: DataFrame, aggregate: str) -> tuple[DataFrame, Any]:
    """Return the rows unchanged, with an aggregate computed in one job and without a shuffle."""
    observation = Observation()
    rows.observe(observation, expr(f"{aggregate} AS value")).write.save(
        format="noop", mode="append"
    )
    return rows, observation.get["value"]


def stage_rare_rows(rows: DataFrame, stem_from: DataFrame | None = None) -> DataFrame:
    """Stage a usually small or empty DataFrame, returning an empty relation if it has no rows.

    Spark can then prune every join and plan branch that depends only on it. If all rows derive
    from ``stem_from``, an earlier result of this function, and that is empty, no job runs.
    """
    if stem_from is not None and is_known_empty(stem_from):
        return empty_like(rows)
    staged_df, row_count = stage_measured(rows)
    return staged_df if row_count else empty_like(staged_df)


def union_rare_branch(
    main_df: DataFrame, rare_df: DataFrame, build_branch: Callable[[], DataFrame]
) -> DataFrame:
    """Union ``main_df`` with a branch whose rows all derive from the staged ``rare_df``.

    If Spark would prune the whole branch, it is never built, which also saves planning time.
    """
    return main_df if is_known_empty(rare_df) else main_df.unionByName(build_branch())


def empty_like(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same columns that the optimizer knows is empty."""
    null_columns = (
        f"CAST(NULL AS {dtype}) AS {identifier(name)}" for name, dtype in df.dtypes
    )
    return df.sparkSession.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")


def is_known_empty(rare_df: DataFrame) -> bool:
    """Return whether a result of ``stage_rare_rows`` is empty."""
    return not rare_df.inputFiles()


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    disabled_options = (
        "parquet.enable.dictionary",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs",
    )
    return rows.write.options(
        compression=COMPRESSION, **dict.fromkeys(disabled_options, False)
    )


@cache
def _local_temp_folder() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="mapseam-", ignore_cleanup_errors=True)
