"""Tests for linear scaling on hubs, nested rings and duplicates, and for staged partitioning."""

import random
from bisect import bisect_left
from itertools import accumulate
from unittest.mock import patch

import pytest
from mapseam.operators import noding
from mapseam.operators.quantiles import merge_summaries, quantile, quantile_summaries
from mapseam.operators.relational import with_row_id
from mapseam.plans.contours import contour_nesting
from mapseam.plans.heights import approx_height_error_quantiles
from mapseam.plans.linework import node_road_linework
from mapseam.sources.scratch import BucketSpec
from tests.tables import EAST, NORTH, feature, line, road, write_database


def square(x, y, radius):
    corners = [(-1, -1), (1, -1), (1, 1), (-1, 1), (-1, -1)]
    return line([(x + radius * dx, y + radius * dy) for dx, dy in corners])


def record_row_counts(module, name, counts):
    """Patch a function to append the row count of each result to ``counts``."""
    original = getattr(module, name)

    def wrapper(*args):
        df = original(*args)
        counts.append(df.count())
        return df

    return patch.object(module, name, wrapper)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("spokes", [1000, 20_000])
def test_segments_through_same_point_yield_one_cut_each(layer, spokes):
    y_offsets = [(n - spokes / 2) * 20 / spokes for n in range(spokes)]
    lines = layer(*(line([(-10, 10 - dy), (30, 10 + dy)]) for dy in y_offsets))
    cut_counts = []
    with record_row_counts(noding, "cut_points", cut_counts):
        network = noding.node_lines(lines)
    assert cut_counts == [spokes]
    degrees = (
        network.chains.selectExpr("stack(2, x1, y1, x2, y2) AS (x, y)")
        .groupBy("x", "y")
        .count()
    )
    hub = ((origin + 10) * network.units_per_metre for origin in (EAST, NORTH))
    assert degrees.filter("count > 1").collect() == [(*hub, 2 * spokes)]


def test_bucketed_staging_avoids_shuffle_and_sort_and_leaves_no_table(
    spark, many_partitions
):
    buckets = BucketSpec("key", 5)
    df = spark.range(100).selectExpr("id % 20 AS key", "id")
    left, right = (buckets.stage(buckets.deal(df)) for _ in range(2))
    counts = left.join(right.drop("id"), "key").groupBy("key").count()
    assert "Exchange" not in get_executed_plan(
        counts
    ) and "Sort " not in get_executed_plan(counts)
    assert dict(counts.collect()) == dict.fromkeys(range(20), 25)
    assert spark.sql("SHOW TABLES IN default").isEmpty()


def test_row_ids_advance_by_row_weight(spark, many_partitions):
    numbered = with_row_id(spark.range(50).toDF("n"), ["n"], stands_for="n % 4")
    expected_ids = accumulate((n % 4 for n in range(50)), initial=1)
    assert sorted(numbered.collect()) == list(zip(expected_ids, range(50)))


def test_merged_weighted_quantiles_stay_within_rank_error_bound(spark):
    rng = random.Random(4)
    weight_fns = [
        lambda: 1,
        lambda: int(rng.paretovariate(0.7)),
        lambda: rng.randrange(10**14),
    ]
    rows = [(n % 3, rng.gauss(0, 1), weight_fns[n % 3]()) for n in range(9000)]
    df = spark.createDataFrame(
        [*rows, (3, None, 1), (3, 1.0, 0)], "k int, v double, w long"
    )
    splits = df.filter("v < 0.3"), df.filter("v IS NULL OR v >= 0.3")
    low, high = (quantile_summaries(split, ["k"], "v", "w") for split in splits)
    probabilities = [n / 20 for n in range(21)]
    merged = merge_summaries(low.union(high), ["k"])
    results = merged.selectExpr("k", "total", *map(quantile, probabilities)).collect()
    assert len(results) == 3
    for key, total, *estimates in results:
        values, weights = zip(*sorted(row[1:] for row in rows if row[0] == key))
        cumulative = list(accumulate(weights, initial=0))
        assert total == cumulative[-1]
        for p, estimate in zip(probabilities, estimates):
            idx = bisect_left(values, estimate)
            assert (
                cumulative[idx] / total - 0.005
                <= p
                <= cumulative[idx + 1] / total + 0.005
            )


def test_height_errors_of_duplicate_geometries_are_weighted_not_exploded(
    spark, tmp_path
):
    copies = 20_000
    data_dir = write_database(
        tmp_path,
        roads=[road(n, line("0 0, 10 0", z=6.0 + n)) for n in range(copies)],
        contours=[feature(n, line("4 -1, 4 1")) for n in range(copies)],
    )
    report = approx_height_error_quantiles(spark, data_dir)
    assert "array_repeat" not in get_executed_plan(report)
    (row,) = report.collect()
    assert row.crossings == copies**2
    assert [p / copies for p in row[-3:]] == pytest.approx([0.5, 0.9, 0.99], abs=0.01)
