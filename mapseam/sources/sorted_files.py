"""Parquet tables with file pruning and file-level copy-on-write updates.

Rows are range-partitioned by a string *sort key*, so each key maps to exactly one file. An index
stored next to the files records each file's minimum key. An update rewrites only the affected
files, into a new folder whose index also references all the unchanged files.
Nothing is overwritten, so each folder remains a complete snapshot of the table.
"""

from __future__ import annotations

import json
import posixpath
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.types import StructType

from mapseam.frames import identifier, aggregate_by
from mapseam.operators.relational import apply_changes
from mapseam.sources import files
from mapseam.sources.scratch import COMPRESSION, stage

SORT_KEY_COLUMN = "_mapseam_place"
ROWS_PER_FILE = 1_000_000
# The leading underscore makes Spark skip this file when it reads the folder.
_INDEX_FILE = "_files.json"
_FILE_COLUMN = "mapseam_file"
_ROW_GROUP_BYTES = 4 << 20
# Maximum fill ratio of a compacted file, so that the halves of a split file are not merged again.
_COMPACTION_FILL_RATIO = 0.75


class StoredFile(NamedTuple):
    """A file's path relative to the index folder, row count, minimum sort key and statistics."""

    path: str
    rows: int
    first: str
    summary: Sequence[Any]


@dataclass(frozen=True)
class SortedFiles:
    """A table snapshot. Like Spark's own file index, it holds one small entry per file."""

    spark: SparkSession
    folder: str
    schema: StructType
    rows_per_file: int
    # Aggregate expressions for the per-file statistics, and arbitrary caller-defined metadata.
    summaries: Sequence[str]
    notes: Mapping[str, str]
    files: Sequence[StoredFile] = ()

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> SortedFiles:
        """Load a snapshot from the index in a folder."""
        index = json.loads(files.read_text(spark, f"{folder}/{_INDEX_FILE}"))
        index["schema"] = StructType.fromJson(index["schema"])
        index["files"] = [StoredFile(*entry) for entry in index["files"]]
        return cls(spark, folder, **index)

    @classmethod
    def write(
        cls,
        sorted_df: DataFrame,
        folder: str,
        rows_per_file: int = ROWS_PER_FILE,
        summaries: Sequence[str] = (),
        **metadata: str,
    ) -> SortedFiles:
        """Write the output of ``range_partition_and_sort`` to a folder that does not exist yet."""
        table = cls(
            sorted_df.sparkSession,
            folder,
            sorted_df.schema,
            rows_per_file,
            summaries,
            metadata,
        )
        return table._indexed(table._write_files(sorted_df, rows_per_file))

    def read(self, selected_files: Iterable[StoredFile] | None = None) -> DataFrame:
        """Read the selected files, or all files by default."""
        selected_files = self.files if selected_files is None else selected_files
        paths = (f"{self.folder}/{file.path}" for file in selected_files)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows with the given sort keys, reading only files that may contain them."""
        file_ids = (
            self._with_home(keys_df.select(SORT_KEY_COLUMN))
            .select(_FILE_COLUMN)
            .distinct()
            .collect()
        )
        df = self.read(self.files[file_id] for (file_id,) in file_ids if self.files)
        return df.join(keys_df, SORT_KEY_COLUMN, "left_semi")

    def update(self, changes: DataFrame, folder: str) -> SortedFiles:
        """Write a new snapshot to ``folder``, upserting by sort key and removing ``deleted`` rows.

        Each affected file is rewritten by one task. A file that could exceed the row limit is
        spread across tasks and split into half-full files.
        """
        changes = changes.selectExpr(*map(identifier, self.schema.names), "deleted")
        changes = stage(self._with_home(changes))
        upsert_counts = dict(
            aggregate_by(changes, [_FILE_COLUMN], "count_if(NOT deleted)").collect()
        )
        affected_files = {
            file_id: self.files[file_id] for file_id in upsert_counts if self.files
        }
        estimated_rows = {
            file_id: upsert_counts[file_id]
            + (affected_files[file_id].rows if affected_files else 0)
            for file_id in upsert_counts
        }
        next_snapshot = replace(self, folder=folder)

        def merge_changes(file_ids: list[int]) -> DataFrame:
            existing_df = self._with_home(
                self.read(
                    affected_files[file_id] for file_id in file_ids if affected_files
                )
            )
            return apply_changes(
                existing_df,
                changes.filter(col(_FILE_COLUMN).isin(file_ids)),
                [SORT_KEY_COLUMN],
            )

        new_files, max_rows = [], self.rows_per_file
        if ids_to_rewrite := [
            file_id for file_id, count in estimated_rows.items() if count <= max_rows
        ]:
            df = merge_changes(ids_to_rewrite).repartition(_FILE_COLUMN)
            new_files += next_snapshot._write_files(df, max_rows, "rewritten")
        if ids_to_split := [
            file_id for file_id, count in estimated_rows.items() if count > max_rows
        ]:
            df = merge_changes(ids_to_split).repartitionByRange(SORT_KEY_COLUMN)
            new_files += next_snapshot._write_files(df, max_rows // 2 + 1, "divided")
        unchanged_files = (
            file
            for file_id, file in enumerate(self.files)
            if file_id not in affected_files
        )
        return next_snapshot._indexed(
            [*self._seen_from(folder, unchanged_files), *new_files]
        )

    def compact(self, folder: str) -> SortedFiles:
        """Write a new snapshot to ``folder`` with one file per ``small_neighbours`` group.

        Each group is rewritten by one task, and no other files are read.
        """
        groups = self.small_neighbours()
        next_snapshot = replace(self, folder=folder)
        new_files = []
        files_to_merge = {file.path: file for group in groups for file in group}
        if groups:
            group_index = replace(self, files=[group[0] for group in groups])
            df = group_index._with_home(self.read(files_to_merge.values())).repartition(
                _FILE_COLUMN
            )
            new_files = next_snapshot._write_files(df, self.rows_per_file, "merged")
        unchanged_files = (
            file for file in self.files if file.path not in files_to_merge
        )
        return next_snapshot._indexed(
            [*self._seen_from(folder, unchanged_files), *new_files]
        )

    def small_neighbours(self) -> list[list[StoredFile]]:
        """Return groups of two or more adjacent files that fit in one file with room to grow."""
        groups, remaining_capacity = [], 0.0
        for file in self.files:
            if file.rows > remaining_capacity:
                groups.append([])
                remaining_capacity = _COMPACTION_FILL_RATIO * self.rows_per_file
            groups[-1].append(file)
            remaining_capacity -= file.rows
        return [group for group in groups if len(group) > 1]

    def earlier_folders(self) -> set[str]:
        """Return the names of the sibling folders whose files this snapshot references."""
        return {
            file.path.split("/")[1]
            for file in self.files
            if file.path.startswith("../")
        }

    def _seen_from(
        self, folder: str, entries: Iterable[StoredFile]
    ) -> list[StoredFile]:
        relative_folder = posixpath.relpath(self.folder, folder)
        return [
            file._replace(path=posixpath.normpath(f"{relative_folder}/{file.path}"))
            for file in entries
        ]

    def _with_home(self, df: DataFrame) -> DataFrame:
        range_bounds = self.spark.sparkContext.broadcast(
            [file.first for file in self.files[1:]]
        )

        def find_file_ids(sort_keys: pa.Array) -> pa.Array:
            return pa.array(
                [
                    bisect_right(range_bounds.value, key)
                    for key in sort_keys.to_pylist()
                ],
                "int32",
            )

        return df.withColumn(
            _FILE_COLUMN, arrow_udf(find_file_ids, "int")(SORT_KEY_COLUMN)
        )

    def _write_files(
        self, df: DataFrame, max_rows: int, subfolder: str = ""
    ) -> list[StoredFile]:
        """Write files and return their index entries. A subfolder is partitioned by file ID."""
        target = f"{self.folder}/{subfolder}"
        writer = df.write
        if subfolder:
            writer = df.sortWithinPartitions(
                _FILE_COLUMN, SORT_KEY_COLUMN
            ).write.partitionBy(_FILE_COLUMN)
        options = {
            "parquet.block.size": _ROW_GROUP_BYTES,
            "maxRecordsPerFile": max_rows,
        }
        writer.options(**options).parquet(target, compression=COMPRESSION)
        path_expr = f"substring_index(_metadata.file_path, '/', {-3 if subfolder else -1}) AS {_FILE_COLUMN}"
        written_df = self.spark.read.schema(self.schema).parquet(
            target, recursiveFileLookup=True
        )
        aggregates = "count(*)", f"min({SORT_KEY_COLUMN})", *self.summaries
        file_stats = aggregate_by(
            written_df.selectExpr(path_expr, "*"), [_FILE_COLUMN], *aggregates
        )
        return [StoredFile(*row[:3], row[3:]) for row in file_stats.collect()]

    def _indexed(self, entries: Iterable[StoredFile]) -> SortedFiles:
        table = replace(self, files=sorted(entries, key=lambda file: file.first))
        index = {
            name: getattr(table, name)
            for name in ("rows_per_file", "summaries", "notes")
        }
        index |= {"schema": table.schema.jsonValue(), "files": table.files}
        files.create_text(self.spark, f"{self.folder}/{_INDEX_FILE}", json.dumps(index))
        return table


def range_partition_and_sort(df: DataFrame) -> DataFrame:
    """Range-partition the rows by sort key and sort within each partition."""
    return df.repartitionByRange(SORT_KEY_COLUMN).sortWithinPartitions(SORT_KEY_COLUMN)


def with_sort_key(df: DataFrame, key_column: str) -> DataFrame:
    """Add the sort key column by casting ``key_column`` to a string."""
    return df.withColumn(SORT_KEY_COLUMN, expr(f"string({identifier(key_column)})"))
