"""Overwrite catalog tables without exposing partially written data.

New rows are written to a staging table with the same format, in a new folder next to the old
one. Only after all staging tables are complete is each live table pointed at its new folder,
which is a single catalog operation. The old folder is retained for readers that still use it.

A table that is not defined by a single location, such as a partitioned table, is swapped with
its staging table by renaming instead, and stays in the catalog as ``<name>_retired_<number>``.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from mapseam.errors import LayerError
from mapseam.frames import identifier, run_concurrently
from mapseam.functions.text import sql_string_list
from mapseam.sources import files

log = logging.getLogger(__name__)

# Formats whose tables consist only of the data files in their folder.
_PLAIN_FORMATS = ("parquet", "orc", "json", "avro", "hive")


def open_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a table or view, first completing any interrupted table swap."""
    if not _recover_and_check_exists(spark, name):
        raise LayerError(f"there is no table {name}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def check_replaceable(spark: SparkSession, *names: str) -> None:
    """Raise ``LayerError`` if any of the names refers to a view."""
    for name in names:
        if (
            _recover_and_check_exists(spark, name)
            and spark.catalog.getTable(name).tableType == "VIEW"
        ):
            raise LayerError(f"{name} is a view, and cannot be written")


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create a schema if it does not exist, at the given location or else in the warehouse."""
    location_clause = f" LOCATION {sql_string_list([location])}" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}{location_clause}")


def replace_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Create or overwrite each ``<schema>.<table>``, committing them in the given order.

    If any write fails, no table changes. New columns are added to the table, and columns
    missing from the DataFrame are filled with nulls.
    """
    staging_tables = [
        _StagingTable.beside(spark, name, df) for name, df in tables.items()
    ]
    try:
        run_concurrently(
            spark, [staging_table.write for staging_table in staging_tables]
        )
    except Exception:
        for staging_table in staging_tables:
            staging_table.discard()
        raise
    for staging_table in staging_tables:
        staging_table.go_live()


@dataclass(frozen=True)
class _StagingTable:
    spark: SparkSession
    live: str
    rows: DataFrame
    folder: str
    # Catalog metadata for the live table; empty if the table does not exist yet.
    details: Mapping[str, Any]

    @classmethod
    def beside(
        cls, spark: SparkSession, live_table: str, df: DataFrame
    ) -> _StagingTable:
        schema, _, table = live_table.rpartition(".")
        details = {}
        if _recover_and_check_exists(spark, live_table):
            details = json.loads(
                spark.sql(f"DESCRIBE TABLE EXTENDED {live_table} AS JSON").first()[0]
            )
        parent = details.get("location", "").rstrip("/").rpartition("/")[0]
        parent = parent or spark.catalog.getDatabase(schema).locationUri
        return cls(spark, live_table, df, f"{parent}/{table}-{uuid4().hex}", details)

    @property
    def name(self) -> str:
        return _staging_table_name(self.live)

    def write(self) -> None:
        # Staging tables are external, so dropping one left by an interrupted run deletes no files.
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        if not self._fits():
            self.rows.write.saveAsTable(self.name, "parquet", path=self.folder)
            return
        create_sql = f"CREATE TABLE {self.name} LIKE {self.live} LOCATION {sql_string_list([self.folder])}"
        properties = self.details.get("table_properties", {}).items()
        properties_sql = ", ".join(
            f"{sql_string_list([key])} = {sql_string_list([value])}"
            for key, value in properties
        )
        self.spark.sql(
            f"{create_sql} TBLPROPERTIES ({properties_sql})"
            if properties_sql
            else create_sql
        )
        self._add_columns(self.name)
        target_df = self.spark.table(self.name)
        aligned_df = target_df.limit(0).unionByName(self.rows, allowMissingColumns=True)
        aligned_df.write.insertInto(self.name)

    def go_live(self) -> None:
        is_unpartitioned = not self.details.get("partition_columns")
        if (
            self._fits()
            and is_unpartitioned
            and self.details["provider"].lower() in _PLAIN_FORMATS
        ):
            self._add_columns(self.live)
            self.spark.sql(
                f"ALTER TABLE {self.live} SET LOCATION {sql_string_list([self.folder])}"
            )
            self.spark.sql(f"DROP TABLE {self.name}")
        else:
            if self.details:
                retired_name = f"{self.live}_retired_{uuid4().hex[:12]}"
                self.spark.sql(f"ALTER TABLE {self.live} RENAME TO {retired_name}")
            self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {self.live}")
        self.spark.catalog.refreshTable(self.live)
        log.info("%s is now in %s", self.live, self.folder)

    def discard(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        fs, staging_path = files.resolve_path(self.spark, self.folder)
        fs.delete(staging_path, True)

    def _fits(self) -> bool:
        """Return whether the live table exists and none of its column types would change."""
        if not self.details:
            return False
        existing_types = self._types(self.live)
        return all(
            existing_types.get(name.lower(), dtype) == dtype
            for name, dtype in self.rows.dtypes
        )

    def _add_columns(self, table: str) -> None:
        existing_types = self._types(table)
        new_columns = [
            f"{identifier(name)} {dtype}"
            for name, dtype in self.rows.dtypes
            if name.lower() not in existing_types
        ]
        if new_columns:
            self.spark.sql(
                f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new_columns)})"
            )

    def _types(self, table: str) -> dict[str, str]:
        return {name.lower(): dtype for name, dtype in self.spark.table(table).dtypes}


def _staging_table_name(live_table: str) -> str:
    return f"{live_table}_mapseam_draft"


def _recover_and_check_exists(spark: SparkSession, name: str) -> bool:
    """Complete any swap interrupted between its two renames; return whether the table exists."""
    if spark.catalog.tableExists(name):
        return True
    schema, _, table = name.rpartition(".")
    if not spark.catalog.tableExists(_staging_table_name(name)):
        return False
    if spark.sql(
        f"SHOW TABLES IN {schema} LIKE {sql_string_list([f'{table}_retired_*'])}"
    ).isEmpty():
        return False
    spark.sql(f"ALTER TABLE {_staging_table_name(name)} RENAME TO {name}")
    return True
