"""Tests for plain SQL dumps and the scripts that apply corrections to a database."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from mapseam.errors import LayerError
from mapseam.sources.dumps import Dump, write_dump
from tests.bruteforce.binary import pack
from tests.tables import line

# Synthetic dump. Some rows look like SQL statements, and the last three tables are malformed.
EDGE_CASE_DUMP = r"""-- A comment
CREATE TABLE public.notes (
    note text
);
CREATE TYPE public.remark AS (
    note integer
);
CREATE TABLE public.undumped (
    id bigint
);
CREATE TABLE topo."Odd ""name"".x" (
    id bigint NOT NULL,
    "A, b" character varying(10) DEFAULT 'x'::text,
    lots integer[],
    seen boolean
);
CREATE TABLE public.mistyped (
    id integer
);
COPY backup.notes (note) FROM stdin;
\.
COPY public.notes (note) FROM stdin;
COPY public.undumped (id) FROM stdin;

\\.
\.
COPY topo."Odd ""name"".x" (id, "A, b", lots, seen) FROM stdin;
1|007|{1,2}|t
2|a\tb\nc\\n\\\té|\N|f
3|\\N||\N
\.
COPY public.mistyped (id) FROM stdin;
one
\.
COPY public.ragged (a, b) FROM stdin;
1|2|3
\.
COPY public.cut (a) FROM stdin;
1
""".replace("|", "\t")


def test_parses_typed_tables_and_rejects_malformed_ones(spark, tmp_path):
    (path := tmp_path / "topo.sql").write_text(EDGE_CASE_DUMP, newline="\r\n")
    dump = Dump(spark, str(path))
    quoted_name_df = dump.read("absent", 'Odd "name".x')
    assert quoted_name_df.columns == ["id", "A, b", "lots", "seen"]
    assert sorted(quoted_name_df.collect()) == [
        (1, "007", "{1,2}", True),
        (2, "a\tb\nc\\n\\\té", None, False),
        (3, "\\N", "", None),
    ]
    notes = sorted(row.note for row in dump.read("notes").collect())
    assert notes == ["", "COPY public.undumped (id) FROM stdin;", "\\."]
    expected_errors = {
        "absent": "no table absent",
        "undumped": "no COPY statement",
        "mistyped": "does not fit its columns: 'one'",
        "ragged": "does not fit its columns",
        "cut": "breaks off within table public.cut",
    }
    for name, message in expected_errors.items():
        with pytest.raises(LayerError, match=message):
            dump.read(name)


def test_tables_round_trip_through_single_file_read_in_parallel(spark, tmp_path):
    rng = random.Random(1)
    tokens = [*"\\\\\t\n\r\b\f\vNn.é '\"", "\\N", "\\."]
    rows = [
        (n, "".join(rng.choices(tokens, k=n % 9)), rng.random()) for n in range(900)
    ]
    tables = {
        "first": [*rows[:500], (None, None, None)],
        "none": [],
        "last": rows[500:],
    }
    for name, table_rows in tables.items():
        df = spark.createDataFrame(table_rows, "id long, `a.b` string, z double")
        write_dump(df, str(tmp_path / name), "topo", name)
    part_files = sorted(tmp_path.glob("*/[a-z]*"))
    (path := tmp_path / "whole.sql").write_bytes(
        b"".join(map(Path.read_bytes, part_files))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    try:
        dump = Dump(spark, str(path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(dump._lines.inputFiles()) > 5
    for name, table_rows in tables.items():
        assert Counter(dump.read(name).collect()) == Counter(table_rows)
