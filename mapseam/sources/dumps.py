"""Distributed reading and writing of PostgreSQL plain SQL dumps.

A dump defines each table in a CREATE TABLE statement and lists its rows, one per line, between
a COPY statement and an end-of-data marker. Spark splits the text into byte ranges and stages
the lines with their positions. Only the few metadata lines are collected to the driver. A table
is read by filtering on its position range, and predicate pushdown skips the row groups of all
other tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from mapseam.errors import LayerError
from mapseam.frames import identifier
from mapseam.functions.text import sql_string_list
from mapseam.model import GEOMETRY_TYPE
from mapseam.sources import files
from mapseam.sources.binary_layers import to_ewkb_hex_batched
from mapseam.sources.scratch import stage, stage_measured

# Maximum number of table and column definition lines. Dumps that exceed it are rejected.
MAX_OUTLINE_LINES = 200_000
# PostgreSQL to Spark type mapping. Values of any other type are left as strings.
_SQL_TO_SPARK_TYPES = {
    "smallint": "int",
    "integer": "int",
    "bigint": "bigint",
    "real": "float",
    "double precision": "double",
    "boolean": "boolean",
}
_SPARK_TO_SQL_TYPES = {
    spark_type: sql_type for sql_type, spark_type in _SQL_TO_SPARK_TYPES.items()
} | {
    "date": "date",
    "timestamp": "timestamp with time zone",
    "timestamp_ntz": "timestamp without time zone",
    "binary": "bytea",
    GEOMETRY_TYPE: "geometry",
}
# COPY text format: control character escapes, the null marker and the end-of-data marker.
_ESCAPES = {
    "\b": r"\b",
    "\f": r"\f",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
    "\v": r"\v",
}
_NULL, _END = r"\N", r"\."
_IDENTIFIER_PATTERN = r'(?:"(?:[^"]|"")+"|[^\s".,()]+)'
_CREATE_PATTERN = rf"CREATE (?:UNLOGGED )?TABLE ({_IDENTIFIER_PATTERN}(?:\.{_IDENTIFIER_PATTERN})?) \("
_COLUMN_PATTERN = (
    rf"    ({_IDENTIFIER_PATTERN}) ({'|'.join(_SQL_TO_SPARK_TYPES)})(?:[ ,].*)?"
)
_COPY_PATTERN = rf"COPY ({_IDENTIFIER_PATTERN}(?:\.{_IDENTIFIER_PATTERN})?) +(?:\((.*)\) )?FROM stdin;"
_POSITION_COLUMNS = ("file", "split", "serial")


@dataclass
class _TableMetadata:
    """Parsed metadata for a dumped table, whose rows lie between ``start`` and ``end``."""

    types: dict[str, str] = field(default_factory=dict)
    columns: tuple[str, ...] = ()
    start: Row | None = None
    end: Row | None = None


class Dump:
    """Reads a UTF-8 dump from one file, or from a folder of files split on line boundaries.

    Files are ordered by name. A table name found in several schemas resolves to ``schema``.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str = "public"
    ) -> None:
        if not files.exists(spark, location):
            raise LayerError(f"there is no dump {location}")
        text_df = spark.read.text(files.escape_glob(location), recursiveFileLookup=True)
        position_exprs = (
            "_metadata.file_path",
            "_metadata.file_block_start",
            "monotonically_increasing_id()",
        )
        self._lines = stage(
            text_df.selectExpr(*position_exprs, "value").toDF(
                *_POSITION_COLUMNS, "line"
            )
        )
        metadata_pattern = rf"\A(?:{_CREATE_PATTERN}|{_COLUMN_PATTERN}|\);?|{_COPY_PATTERN}|{re.escape(_END)})\z"
        metadata_lines = self._lines.filter(
            ~col("line").contains("\t") & col("line").rlike(metadata_pattern)
        )
        metadata_lines = metadata_lines.take(MAX_OUTLINE_LINES + 1)
        if len(metadata_lines) > MAX_OUTLINE_LINES:
            raise LayerError(
                f"the dump {location} defines too many tables; dump only the layers"
            )
        self._location = location
        self._schema = schema
        self._tables = _tables(sorted(metadata_lines))

    def find(self, *names: str) -> tuple[str, ...]:
        """Return the schema and table name for the first of ``names`` found in the dump."""
        for name in names:
            matches = [table for table in self._tables if table[-1] == name]
            if (self._schema, name) in matches:
                return self._schema, name
            if len(matches) > 1:
                raise LayerError(
                    f"several schemas of {self._location} have a table {name}"
                )
            if matches:
                return matches[0]
        raise LayerError(f"there is no table {names[0]} in {self._location}")

    def read(self, *names: str) -> DataFrame:
        """Read the table resolved by ``find``. Fail on missing, truncated or malformed data."""
        table, name = self._tables[table_key := self.find(*names)], ".".join(table_key)
        if not table.start:
            raise LayerError(
                f"table {name} has no COPY statement; dump its data without --inserts"
            )
        if not table.end:
            raise LayerError(
                f"the dump {self._location} breaks off within table {name}"
            )
        lines = self._lines.filter(
            f"{_position_predicate('>', table.start)} AND {_position_predicate('<', table.end)}"
        )
        fields_expr = rf"transform(split(line, '\t'), f -> {_unescape('f')})"
        rows = lines.selectExpr("line", f"explode(array({fields_expr})) AS fields")
        cast_exprs = []
        checks = ["is_valid_utf8(line)", f"size(fields) = {len(table.columns)}"]
        for i, column in enumerate(table.columns):
            cast_exprs.append(
                f"try_cast(get(fields, {i}) AS {table.types.get(column, 'string')})"
            )
            checks.append(f"isnull({cast_exprs[-1]}) = isnull(get(fields, {i}))")
        error_expr = f"IF(array_contains(array({', '.join(checks)}), false), left(line, 60), NULL)"
        aliased_exprs = (f"{expr} AS c{i}" for i, expr in enumerate(cast_exprs))
        rows, malformed_line = stage_measured(
            rows.selectExpr(*aliased_exprs, f"{error_expr} AS fault"), "min(fault)"
        )
        if malformed_line is not None:
            raise LayerError(
                f"table {name} holds a row that does not fit its columns: {malformed_line!r}"
            )
        return rows.drop("fault").toDF(*table.columns)


def write_dump(rows: DataFrame, folder: str, schema: str, name: str) -> None:
    """Write a SQL dump to a new folder. Running its files in name order creates the table.

    Geometry is encoded as EWKB and nested values are cast to strings. The script fails if the
    table already exists.
    """
    values = (coalesce(_format_column(*column), lit(_NULL)) for column in rows.dtypes)
    rows.select(concat_ws("\t", *values).alias("line")).write.text(folder)
    table = sql_name(schema, name)
    columns = ", ".join(map(sql_name, rows.columns))
    column_defs = (
        f"    {sql_name(column)} {_SPARK_TO_SQL_TYPES.get(dtype, 'text')}"
        for column, dtype in rows.dtypes
    )
    header = (
        "SET client_encoding = 'UTF8';",
        f"CREATE SCHEMA IF NOT EXISTS {sql_name(schema)};",
        f"CREATE TABLE {table} (",
        ",\n".join(column_defs),
        ");",
        f"COPY {table} ({columns}) FROM stdin;\n",
    )
    files.create_text(rows.sparkSession, f"{folder}/head.sql", "\n".join(header))
    files.create_text(rows.sparkSession, f"{folder}/tail.sql", f"{_END}\n")


def sql_name(*parts: str) -> str:
    """Quote each part as a PostgreSQL identifier and join them into a qualified name."""
    return ".".join('"' + part.replace('"', '""') + '"' for part in parts)


def _tables(metadata_lines: Iterable[Row]) -> dict[tuple[str, ...], _TableMetadata]:
    """Parse table metadata from ordered lines, skipping data rows that resemble statements."""
    tables = {}
    ddl_table = _TableMetadata()
    copy_table = None
    for row in metadata_lines:
        if copy_table:
            if row.line == _END:
                copy_table.end, copy_table = row, None
        elif match := re.fullmatch(_CREATE_PATTERN, row.line):
            ddl_table = tables.setdefault(
                _parse_identifiers(match[1]), _TableMetadata()
            )
        elif match := re.fullmatch(_COLUMN_PATTERN, row.line):
            ddl_table.types.setdefault(
                *_parse_identifiers(match[1]), _SQL_TO_SPARK_TYPES[match[2]]
            )
        elif match := re.fullmatch(_COPY_PATTERN, row.line):
            copy_table = tables.setdefault(
                _parse_identifiers(match[1]), _TableMetadata()
            )
            if copy_table.start:
                raise LayerError(f"table {match[1]} is dumped more than once")
            copy_table.start, copy_table.columns = row, _parse_identifiers(
                match[2] or ""
            )
        else:
            ddl_table = _TableMetadata()
    return tables


def _parse_identifiers(text: str) -> tuple[str, ...]:
    names = re.findall(_IDENTIFIER_PATTERN, text)
    return tuple(
        name[1:-1].replace('""', '"') if name[0] == '"' else name.lower()
        for name in names
    )


def _position_predicate(op: str, position: Row) -> str:
    """Build a predicate for lines before or after ``position`` that supports Parquet pushdown."""
    file = sql_string_list([position.file])
    split = position.split
    serial = position.serial
    in_file_predicate = (
        f"split {op} {split} OR split = {split} AND serial {op} {serial}"
    )
    return f"(file {op} {file} OR file = {file} AND ({in_file_predicate}))"


def _unescape(text_expr: str) -> str:
    replace_expr = "piece"
    for character, escape in _ESCAPES.items():
        replace_expr = f"replace({replace_expr}, {sql_string_list([escape])}, chr({ord(character)}))"
    unescaped_expr = rf"array_join(transform(split({text_expr}, r'\\\\'), piece -> {replace_expr}), '\\')"
    return rf"""CASE WHEN NOT contains({text_expr}, '\\') THEN {text_expr}
        WHEN {text_expr} != {sql_string_list([_NULL])} THEN {unescaped_expr} END"""


def _format_column(name: str, dtype: str) -> Column:
    column = identifier(name)
    if dtype == GEOMETRY_TYPE:
        return to_ewkb_hex_batched(name)
    text_expr = {
        "binary": rf"'\\x' || hex({column})",
        "timestamp": f"date_format({column}, 'yyyy-MM-dd HH:mm:ss.SSSSSSxxxxx')",
    }.get(dtype, f"string({column})")
    for character, escape in {"\\": r"\\", **_ESCAPES}.items():
        text_expr = (
            f"replace({text_expr}, chr({ord(character)}), {sql_string_list([escape])})"
        )
    return F.expr(text_expr)
