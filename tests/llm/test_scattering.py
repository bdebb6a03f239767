"""Test duplicate row numbering across filter and block sizes."""

import re
from collections import Counter
from itertools import pairwise

import pytest

from mapseam.llm.documents import CONTENT_HASH
from mapseam.llm.ordering import ordered_shards
from mapseam.llm.scattering import number_duplicates

COPY_COUNTS = {(n, f"text {n}"): 1 for n in range(200)} | {
    (7, "twice"): 2,
    (None, "no id"): 5,
    (8, ""): 4,
    (9, "a third of all rows"): 101,
}


def make_hashed_df(spark, copy_counts):
    df = spark.createDataFrame(
        list(Counter(copy_counts).elements()), "doc_id long, text string"
    )
    return df.repartition(5).selectExpr("*", f"{CONTENT_HASH} AS content")


@pytest.mark.parametrize("sizes", [{}, {"filter_words": 1, "block_repeats": 4}])
def test_duplicates_are_numbered_from_one(spark, sizes):
    get_numbered, summary = number_duplicates(
        make_hashed_df(spark, COPY_COUNTS), "doc_id", **sizes
    )
    expected = [
        (*row, n + 1) for row, count in COPY_COUNTS.items() for n in range(count)
    ]
    assert Counter(map(tuple, get_numbered().drop("content").collect())) == Counter(
        expected
    )
    assert Counter(summary.collect()) == Counter(
        get_numbered().select(summary.columns).collect()
    )


def test_hot_key_duplicates_are_spread_across_partitions(spark, many_partitions):
    get_numbered, _ = number_duplicates(
        make_hashed_df(spark, {(1, "hot"): 600}), block_repeats=10
    )
    partition_sizes = Counter(
        get_numbered().selectExpr("spark_partition_id()").collect()
    )
    assert partition_sizes.total() == 600
    assert max(partition_sizes.values()) < 300


def test_empty_input_produces_no_rows(spark):
    get_numbered, summary = number_duplicates(make_hashed_df(spark, {}))
    assert get_numbered().isEmpty() and summary.isEmpty()


def test_hash_order_starts_at_most_one_python_worker_per_task(spark):
    shards = ordered_shards(make_hashed_df(spark, COPY_COUNTS), None, shard_bytes=1000)
    plan = shards._jdf.queryExecution().executedPlan().toString()
    operators = re.findall(r"ArrowEvalPython|Exchange|Scan", plan)
    assert "ArrowEvalPython" in operators
    assert ("ArrowEvalPython", "ArrowEvalPython") not in pairwise(operators)
