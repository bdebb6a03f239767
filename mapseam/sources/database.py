"""Versioned access to source tables and the outputs that jobs publish on top of them.

Parquet supports neither in-place updates nor multi-table transactions. A job therefore
writes each table to a new folder, then adds a single numbered commit file listing the
current folders of all tables. The commit is atomic: readers see none of the new data
before that file exists and all of it afterwards. Source tables and superseded versions
are never modified or deleted.

WKB and WKT geometry is decoded on read and re-encoded in the same format on publish, so the
encoding is transparent to jobs.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mapseam.errors import LayerError
from mapseam.frames import identifier, run_once, run_concurrently, union_all
from mapseam.model import BACKUP_SUFFIX, DESCRIPTIVE_COLUMNS, TABLE_NAMES, TABLES
from mapseam.operators.relational import apply_changes, get_latest_records
from mapseam.sources import files
from mapseam.sources.binary_layers import (
    Measure,
    validate_and_decode_layer,
    match_stored_format,
)
from mapseam.sources.checks import check_columns
from mapseam.sources.dumps import Dump, sql_name
from mapseam.sources.scratch import (
    COMPRESSION,
    new_checkpoint_subfolder,
    measured,
    scratch_scope,
    stage_measured,
)
from mapseam.sources.sorted_files import SortedFiles

log = logging.getLogger(__name__)

# Maximum number of pending change batches before the next merge compacts the table.
MAX_PENDING_MERGES = 16
# Tiered compaction merges this many appended folders of the same tier into one, so the folder
# count grows only logarithmically with the number of batches.
APPENDS_PER_FOLDER = 8
# Prefix for data locations that refer to a schema in the session catalog.
CATALOG_PREFIX = "catalog:"
# Prefix for data locations that refer to a plain SQL dump.
DUMP_PREFIX = "dump:"


def write_parquet(rows: DataFrame, folder: str) -> None:
    """Write plain Parquet to a folder that does not exist yet."""
    rows.write.parquet(folder, compression=COMPRESSION)


@dataclass(frozen=True)
class Replace:
    """Rows that overwrite a table, written by ``writer``."""

    rows: DataFrame
    writer: Callable[[DataFrame, str], None] = write_parquet


@dataclass(frozen=True)
class Append:
    """Rows to append to a table."""

    rows: DataFrame


@dataclass(frozen=True)
class Merge:
    """Changes to merge, one row per key: an upsert, or a delete if ``deleted`` is true."""

    rows: DataFrame
    key: Sequence[str]


@dataclass(frozen=True)
class Patch:
    """A new version of a ``SortedFiles`` table that reuses most of the current version's files.

    ``writer`` takes the current and new folders and returns the earlier versions still referenced.
    """

    writer: Callable[[str, str], set[str]]


Output = DataFrame | Replace | Append | Merge | Patch
# A callable output is evaluated concurrently with the other writes.
Outputs = Mapping[str, Output | Callable[[], Output]]


class _DumpTableCache:
    """Stages dump tables on first use and keeps them for the scratch scope active at creation."""

    def __init__(self, spark: SparkSession, address: str) -> None:
        self._scope, self.read = copy_context(), cache(self._read)
        self._dump = run_once(
            lambda: self._scope.copy().run(Dump, spark, *address.rsplit("#", 1))
        )

    def full_name(self, name: str) -> str:
        return sql_name(*self._dump().find(TABLE_NAMES.get(name, name), name))

    def _read(self, name: str) -> DataFrame:
        return self._scope.copy().run(
            self._dump().read, TABLE_NAMES.get(name, name), name
        )


class Database:
    """Reads ``<data_dir>/<name>.parquet`` unless a newer version is in ``output_dir``.

    Set ``data_dir`` to ``catalog:<schema>`` to read the tables or views ``<schema>.<name>``
    instead, or to ``dump:<location>[#<schema>]`` to read a plain SQL dump, where tables are
    resolved through ``TABLE_NAMES`` first and then by their own name. ``output_dir`` defaults to
    a new subfolder of the cluster's shared folder. Only one job at a time may publish to an
    output folder. Encoded geometries without an SRID default to ``plain_srid``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        plain_srid: int | None = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.output_dir = str(
            output_dir or new_checkpoint_subfolder(spark, "output")
        ).rstrip("/")
        self._plain_srid = plain_srid
        is_dump = self.data_dir.startswith(DUMP_PREFIX)
        address = self.data_dir.removeprefix(DUMP_PREFIX)
        self._dumped = _DumpTableCache(spark, address) if is_dump else None
        self._measure: Measure | None = None
        self._stored: dict[str, DataFrame] = {}
        self._frames: dict[str, DataFrame] = {}
        self._commit = {"number": 0, "tables": {}, "progress": {}}
        commit_dir = f"{self.output_dir}/_commits"
        commits = [
            name
            for name in files.list_folder(spark, commit_dir)
            if name.endswith(".json")
        ]
        if commits:
            self._commit = json.loads(
                files.read_text(spark, f"{commit_dir}/{max(commits)}")
            )

    @property
    def published(self) -> list[str]:
        """The names of the tables in the output folder."""
        return sorted(self._commit["tables"])

    @property
    def progress(self) -> Mapping[str, Any]:
        """The progress marker of each unfinished job or stream as of the last commit."""
        return self._commit["progress"]

    @property
    def in_catalog(self) -> bool:
        """Whether the source tables come from the catalog."""
        return self.data_dir.startswith(CATALOG_PREFIX)

    @property
    def in_dump(self) -> bool:
        """Whether the source tables come from a plain SQL dump."""
        return self._dumped is not None

    def delivered(self, name: str) -> str:
        """Return a source table's path, or its qualified name in the catalog or dump."""
        if self._dumped:
            return self._dumped.full_name(name)
        if self.in_catalog:
            return ".".join(
                filter(None, [self.data_dir.removeprefix(CATALOG_PREFIX), name])
            )
        return f"{self.data_dir}/{name}.parquet"

    def folders(self, name: str) -> list[str]:
        """Return a published table's data folders, excluding pending changes."""
        return self._locate(self._commit["tables"][name]["folders"])

    def versions(self, name: str) -> dict[str, bool]:
        """Map each version folder of a published table to whether it is still referenced."""
        entry = self._commit["tables"][name]
        table_dir = f"{self.output_dir}/{name}"
        referenced = self._locate(
            [*entry["folders"], *entry["changes"], *entry.get("shared", ())]
        )
        folders = (
            f"{table_dir}/{version}"
            for version in sorted(files.list_folder(self.spark, table_dir))
        )
        return {folder: folder in referenced for folder in folders}

    def is_intact(self, name: str) -> bool:
        """Return whether a table is published and its first folder matches the committed size."""
        entry = self._commit["tables"].get(name)
        return bool(entry) and entry["bytes"] == files.get_size_bytes(
            self.spark, self.folders(name)[0]
        )

    def read_delivered(self, name: str) -> DataFrame:
        """Read a source table without validation, ignoring any published versions."""
        if self._dumped:
            return self._dumped.read(name)
        source = self.delivered(name)
        if self.in_catalog and self.spark.catalog.tableExists(source):
            return self.spark.table(source)
        if not self.in_catalog and files.exists(self.spark, source):
            return self.spark.read.parquet(source)
        raise LayerError(f"there is no table {name} in {self.data_dir}")

    def read_stored(self, name: str) -> DataFrame:
        """Read a table's current version without validation or geometry decoding."""
        if name not in self._stored:
            read_table = (
                self._read_published if name in self.published else self.read_delivered
            )
            self._stored[name] = read_table(name)
        return self._stored[name]

    def read(self, name: str) -> DataFrame:
        """Read a table's current version, validating and decoding known tables and backups."""
        if name not in self._frames:
            rows = self.read_stored(name)
            spec = TABLES.get(name.removesuffix(BACKUP_SUFFIX))
            if spec:
                # Published data was already validated when the publishing job read it.
                measure = self._measure or (
                    None if name in self.published else measured
                )
                rows = validate_and_decode_layer(
                    name, rows, spec, self._plain_srid, measure
                )
            self._frames[name] = rows
        return self._frames[name]

    @contextmanager
    def decoding_once(self) -> Iterator[None]:
        """Stage layers decoded within this context so repeated scans do not decode them again."""
        with scratch_scope(self.spark):
            scratch_context = copy_context()
            self._measure = lambda *args: scratch_context.copy().run(
                stage_measured, *args
            )
            try:
                yield
            finally:
                self._measure = None
                self._frames.clear()

    def read_or_empty(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read a table if published, else return an empty DataFrame with the template's schema."""
        return self.read(name) if name in self.published else template_df.limit(0)

    def read_all(self, *names: str) -> dict[str, DataFrame]:
        """Read several tables concurrently and return them keyed by name."""
        uncached_names = {name for name in names if name not in self._frames}
        run_concurrently(
            self.spark, [partial(self.read, name) for name in uncached_names]
        )
        return {name: self.read(name) for name in names}

    def require(self, column: str, *names: str) -> dict[str, DataFrame]:
        """Read tables with ``read_all``, also requiring one of the ``DESCRIPTIVE_COLUMNS``."""
        required = {column: DESCRIPTIVE_COLUMNS[column]}
        tables = self.read_all(*names)
        return {
            name: check_columns(name, table, required) for name, table in tables.items()
        }

    def publish(
        self, outputs: Outputs, progress: Mapping[str, Any] | None = None
    ) -> None:
        """Commit all outputs and progress markers atomically.

        A plain DataFrame overwrites its table. A progress marker set to ``None`` is removed.
        """
        writes = [
            partial(self._write, name, output) for name, output in outputs.items()
        ]
        entries = dict(zip(outputs, run_concurrently(self.spark, writes)))
        markers = {**self.progress, **(progress or {})}
        commit = {
            "number": self._commit["number"] + 1,
            "tables": {**self._commit["tables"], **entries},
            "progress": {
                job: marker for job, marker in markers.items() if marker is not None
            },
        }
        commit_path = f"{self.output_dir}/_commits/{commit['number']:012d}.json"
        files.create_text(self.spark, commit_path, json.dumps(commit))
        self._commit = commit
        for name in outputs:
            self._stored.pop(name, None)
            self._frames.pop(name, None)
            log.info("published %s in %s", name, self.folders(name)[-1])

    def _locate(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.output_dir}/{folder}" for folder in folders]

    def _read_published(self, name: str) -> DataFrame:
        entry = self._commit["tables"][name]
        schema = StructType.fromJson(entry["schema"])
        if "shared" in entry:
            rows = SortedFiles.open(self.spark, *self.folders(name)).read()
            return rows.selectExpr(*map(identifier, schema.names))
        rows = self.spark.read.schema(schema).parquet(*self.folders(name))
        if not entry["changes"]:
            return rows
        reader = self.spark.read.schema(schema.add("deleted", "boolean"))
        changes = union_all(
            reader.parquet(folder).selectExpr("*", f"{batch_index} AS _merge")
            for batch_index, folder in enumerate(self._locate(entry["changes"]))
        )
        if len(entry["changes"]) > 1:
            changes = get_latest_records(changes, entry["key"], ["_merge"])
        return apply_changes(rows, changes.drop("_merge"), entry["key"])

    def _write(
        self, name: str, output: Output | Callable[[], Output]
    ) -> dict[str, Any]:
        """Write one output to a new folder and return the table's entry for the commit."""
        folder = f"{name}/v{self._commit['number'] + 1}-{uuid4().hex[:12]}"
        location = f"{self.output_dir}/{folder}"
        entry = self._commit["tables"].get(name)
        output = output() if callable(output) else output
        if isinstance(output, Patch):
            referenced_versions = sorted(output.writer(*self.folders(name), location))
            shared = [f"{name}/{v}" for v in referenced_versions]
            size = files.get_size_bytes(self.spark, location)
            return {**entry, "folders": [folder], "shared": shared, "bytes": size}
        output = Replace(output) if isinstance(output, DataFrame) else output
        if name in TABLES and name in self._stored:
            rows = match_stored_format(
                self._stored[name], output.rows, TABLES[name].geometry
            )
            output = replace(output, rows=rows)
        if isinstance(output, Append) and entry:
            return self._append(entry, output.rows, folder)
        if isinstance(output, Merge):
            if entry and len(entry["changes"]) < MAX_PENDING_MERGES:
                write_parquet(output.rows, location)
                return {
                    **entry,
                    "key": list(output.key),
                    "changes": [*entry["changes"], folder],
                }
            target_df = (
                self.read_stored(name)
                if entry
                else output.rows.drop("deleted").limit(0)
            )
            output = Replace(apply_changes(target_df, output.rows, output.key))
        if isinstance(output, Append):
            output = Replace(output.rows)
        output.writer(output.rows, location)
        return {
            "folders": [folder],
            "changes": [],
            "schema": output.rows.schema.jsonValue(),
            "bytes": files.get_size_bytes(self.spark, location),
        }

    def _append(
        self, entry: dict[str, Any], rows: DataFrame, folder: str
    ) -> dict[str, Any]:
        """Append rows, compacting them with the most recent folders when a tier is full."""
        folders = entry["folders"]
        tiers = entry.get("tiers") or [0] * len(entry["folders"])
        tier, max_per_tier = 0, APPENDS_PER_FOLDER - 1
        while tiers[-max_per_tier:] == [tier] * max_per_tier:
            tiers, tier = tiers[:-max_per_tier], tier + 1
        if tier:
            reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
            rows = reader.parquet(*self._locate(folders[len(tiers) :])).unionByName(
                rows
            )
        write_parquet(rows, *self._locate([folder]))
        return {
            **entry,
            "folders": [*folders[: len(tiers)], folder],
            "tiers": [*tiers, tier],
        }
