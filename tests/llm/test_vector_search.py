"""Test top-k vector search against brute-force scoring of all pairs."""

import math
import random
from collections import Counter
from operator import mul

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from mapseam.llm import vector_search
from mapseam.llm.reports import EXACT_TOP_K_SQL, exact_top_k

SCHEMA = "vec_id long, embedding array<double>, vector string"


def run_search(spark, rows, **options):
    df = spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA)
    vectors = vector_search.quantise(df)
    index = vector_search.build_approximation_file(vectors)
    top_k = vector_search.top_inner_products(
        vectors.filter("vec_id % 5 = 0"), index, **options
    )
    return Counter(map(tuple, top_k.collect()))


def reference_search(rows, k, every=5):
    valid = [
        (key, tuple(math.floor(1024 * x) for x in vector))
        for key, vector in rows
        if None not in (key, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    top_k = Counter()
    for query_id, query in {row for row in valid if row[0] % every == 0}:
        scored = [
            (-sum(map(mul, query, vector)), key)
            for key, vector in valid
            if key != query_id
        ]
        top_k.update(
            (query_id, n, key, -s) for n, (s, key) in enumerate(sorted(scored)[:k], 1)
        )
    return top_k


@pytest.mark.parametrize("count, k", [(0, 10), (1, 10), (300, 1), (300, 10)])
def test_handles_ties_duplicates_and_edge_case_vectors_across_blocks(spark, count, k):
    rng = random.Random(count)
    common = [0.9, -0.9, 0.9, 0.9]
    rows = [
        (n, [rng.uniform(-1, 1) for _ in common] if n % 3 else common)
        for n in range(count)
    ]
    if count > 1:
        rows += [(400, None), (405, [0.1, None]), (410, [math.nan]), (415, [-math.inf])]
        rows += [
            (420, []),
            (425, [0.5]),
            (430, [0.0] * 4),
            (-5, [1e6, 0.0, 0.0, 0.0, 7.0]),
        ]
        rows += [(None, common), rows[5], (10, common)]
    assert run_search(spark, rows, k=k, block_bytes=2000) == reference_search(rows, k)


def test_returns_all_vectors_when_fewer_than_k(spark):
    rows = [(0, [1.0, 0.0]), (1, [-1.0, 0.5]), (2, [0.25, 0.5])]
    assert run_search(spark, rows) == {(0, 1, 2, 262144): 1, (0, 2, 1, -1048576): 1}


@pytest.fixture
def reads(monkeypatch):
    """Record the number of exact vectors fetched in each search round."""
    counts = []
    original_fetch = vector_search.fetch_exact

    def spy_fetch(*tables):
        counts.append(original_fetch(*tables).count())
        return original_fetch(*tables)

    monkeypatch.setattr(vector_search, "fetch_exact", spy_fetch)
    return counts


def test_bounds_prune_most_exact_vector_reads(spark, reads):
    vectors = np.random.default_rng(1).normal(0, 128, (2000, 64)).astype(np.int64)
    page = vector_search.Page.of(np.zeros((2000, 3), np.int64), vectors)
    terms, low, high = page.bounds(vectors[:50].astype(float))
    residuals = (vectors[:50] @ vectors.T - terms).T
    assert ((low <= residuals) & (residuals <= high)).all()
    assert len(run_search(spark, enumerate((vectors / 1024).tolist()))) == 400 * 10
    assert reads[0] == 400 * 10 < sum(reads) < 0.01 * 400 * 2000


def test_duplicates_and_ties_need_at_most_k_reads_per_query(spark, reads):
    vectors = np.random.default_rng(2).normal(0, 128, (1500, 64)).astype(np.int64)
    vectors[::3] = vectors[0]
    rows = [(5 * n + 1, vector) for n, vector in enumerate((vectors / 1024).tolist())]
    rows += [(0, rows[0][1]), (50, rows[0][1]), (55, [0.0] * 64)]
    assert run_search(spark, rows) == reference_search(rows, 10)
    assert reads == [3 * 10, 0]


def test_candidate_scan_does_not_read_exact_vectors(spark):
    vectors = spark.range(50).selectExpr("id AS vec_id", "array(id, -id) AS vector")
    index = vector_search.build_approximation_file(vectors)
    queries = vectors.selectExpr(
        "vec_id AS query_id", "0L AS variant", "vector AS query"
    )
    scanned_files = vector_search.find_candidates(
        index.pages, queries, 3, 1000
    ).inputFiles()
    assert set(scanned_files) == set(index.pages.inputFiles()) - set(
        index.exact.inputFiles()
    )
    assert index.pages.columns == [
        "page",
        "bytes",
        "entries",
        "cells",
        "lowest",
        "step",
    ]


@pytest.mark.parametrize(
    "low, high, width",
    [(-128, 127, 1), (0, 128, 2), (-32769, 0, 4), (-(2**63), 2**63 - 1, 8)],
)
def test_components_use_narrowest_integer_type(spark, low, high, width):
    vectors = spark.createDataFrame(
        [(0, [low]), (1, [high])], "vec_id long, vector array<long>"
    )
    index = vector_search.build_approximation_file(vectors)
    exact = index.exact.toArrow()["vector"]
    assert exact.type.value_type.byte_width == width
    assert sorted(exact.to_pylist()) == [[low], [high]]


def test_report_matches_sql_and_reference_search(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    actual = Counter(map(tuple, exact_top_k(spark, corpus_dir).collect()))
    assert actual == Counter(connection.sql(EXACT_TOP_K_SQL).fetchall())
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet").to_pydict()
    assert actual == reference_search(
        zip(table["vec_id"], table["embedding"]), 10, every=100
    )


def test_search_is_exact_when_bounds_cannot_separate_near_duplicates(spark):
    vectors = np.random.default_rng(3).integers(5000, 5004, (600, 8))
    vectors[::50] *= -1
    rows = list(enumerate((vectors / 1024).tolist()))
    assert run_search(spark, rows, k=2) == reference_search(rows, 2)
