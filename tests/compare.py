"""Compare results as multisets of rows, with a tolerance for floating-point values."""

from collections import defaultdict
from datetime import datetime
from math import isclose

import duckdb

from mapseam.plain_sql import build_sql_statements
from tests.bruteforce import layers, roads, snapping
from tests.tables import TABLE_COLUMNS


def get_brute_force_function(job_name):
    """Return the function that computes a job's rows from a ``ReferenceDatabase``, or None."""
    return next(
        (
            getattr(m, job_name)
            for m in (layers, roads, snapping)
            if hasattr(m, job_name)
        ),
        None,
    )


def run_reference_sql(job_name, folder):
    """Run the job's reference SQL in DuckDB and return the result as an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in TABLE_COLUMNS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(build_sql_statements()[job_name]).to_arrow_table()


def to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    unmatched = defaultdict(list)
    for exact_key, doubles, row in map(_split_row, expected):
        unmatched[exact_key].append((doubles, row))
    for candidates in unmatched.values():
        candidates.sort(key=lambda candidate: candidate[0], reverse=True)
    unexpected = []
    for exact_key, doubles, row in sorted(
        map(_split_row, actual), key=lambda parts: parts[1]
    ):
        candidates = unmatched[exact_key]
        for index in reversed(range(len(candidates))):
            if all(map(_values_close, doubles, candidates[index][0])):
                del candidates[index]
                break
        else:
            unexpected.append(row)
    missing = [row for candidates in unmatched.values() for _, row in candidates]
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:4]};"
        f" {len(missing)} missing rows, such as {sorted(missing, key=repr)[:4]}"
    )


def _values_close(a, b):
    """Return whether two doubles are equal within tolerance.

    Large values are mostly coordinates, which must agree to a micrometre.
    """
    return isclose(a, b, rel_tol=1e-13 if abs(a) > 1e5 else 1e-7, abs_tol=1e-6)


def _split_row(row):
    """Return a row's exact-match key, its doubles, and the original row as a tuple."""
    values = [
        item
        for value in row
        for item in ([*value, "]"] if type(value) is list else [value])
    ]
    non_floats = (value for value in values if not isinstance(value, float))
    exact_values = (
        value.timestamp() if isinstance(value, datetime) else value
        for value in non_floats
    )
    float_mask = tuple(isinstance(value, float) for value in values)
    return (
        (*exact_values, float_mask),
        [value for value in values if isinstance(value, float)],
        tuple(row),
    )
