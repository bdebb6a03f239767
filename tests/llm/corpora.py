"""Synthetic documents for tests."""

import random
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql.functions import expr, lit

SYLLABLES = {
    "north": ["ko", "ta", "rik", "sen", "vo", "lu", "mak", "pi", "hes", "an"],
    "south": ["él", "ba", "ço", "di", "gue", "fo", "zá", "cy", "wo", "je"],
}
# Column names that the operators use internally.
COLLIDING_COLUMNS = "row_key document size key spans votes start shard place doc repeat kept _range a.b`c"


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "north"
    source: str | None = "web"


def prose(seed, n_words, lang="north"):
    """Generate sentences and lines of random synthetic words."""
    rng = random.Random(seed)
    parts, starts_sentence = [], True
    for n in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        separator = (
            "."
            if n == n_words - 1
            else rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0]
        )
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts)


@cache
def odd_rows():
    """Return edge-case documents.

    Covers nulls in every column, empty and very long texts, ties, and duplicate rows and ids.
    """
    return (
        Doc(1, None),
        Doc(2, ""),
        Doc(3, " \t\r\n\x0b\x0c "),
        Doc(-4, "12 345 !?", None),
        Doc(5, prose(5, 80), None, None),
        Doc(None, prose(6, 60)),
        Doc(None, None, None, None),
        Doc(7, prose(7, 70, "south"), "south", "Books"),
        Doc(7, prose(7, 70, "south"), "south", "Books"),
        Doc(8, prose(8, 50)),
        Doc(8, prose(9, 50)),
        Doc(9, prose(8, 50), source=""),
        Doc(10, "😀 ΟΔΟΣ é x 　漢字\x00\x1c a  b▁ <s>  <|endoftext|> it's\r\n\n z "),
        Doc(11, prose(11, 25_000), source="émigré"),
        Doc(12, "a" * 3000 + " " * 700 + "ab" * 900),
        Doc(2**63 - 1, "One"),
    )


def to_frame(spark, rows):
    """Build a documents DataFrame, with extra columns to expose column name collisions."""
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    table = pa.Table.from_pylist(
        [row._asdict() for row in rows], pa.schema(column_types)
    )
    extra_columns = (lit("extra").alias(name) for name in COLLIDING_COLUMNS.split())
    n_chars = expr("bigint(length(text)) AS n_chars")
    return spark.createDataFrame(table).select("*", n_chars, *extra_columns)


def to_docs(frame):
    """Collect a DataFrame as ``Doc`` tuples, asserting that all ``to_frame`` columns are preserved."""
    assert frame.columns == [*Doc._fields, "n_chars", *COLLIDING_COLUMNS.split()]
    rows = frame.collect()
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    assert all(set(row[5:]) == {"extra"} for row in rows)
    return [Doc(*row[:4]) for row in rows]


def split_words(text):
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]
