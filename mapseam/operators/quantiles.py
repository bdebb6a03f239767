"""Mergeable quantile summaries for values with integer weights.

Each weight is decomposed into powers of two, which groups the rows into at most 63 levels of
uniform weight. ``percentile_approx`` reduces each level, with map-side partial aggregation, to
evenly spaced quantiles that share its weight. Rank errors sum across levels just as the weights
do, so the error bound holds for any weights without replicating a row once per unit of weight.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from mapseam.frames import aggregate_by

RANK_ERROR = 0.005


def quantile_summaries(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Return ``keys, total, lowest, highest, points`` per key with a positively weighted value.

    ``points`` holds ``value, weight`` pairs in ascending order, whose weights sum exactly to
    ``total``. The cumulative weight at any value is accurate to within ``rank_error * total``.
    """
    # Allocate 3/4 of the error budget to quantile spacing. An odd point count includes the median.
    num_points = math.ceil(4 / (3 * rank_error)) | 1
    accuracy = math.ceil(4 / rank_error)
    powers = "transform(sequence(0, length(bin(_weight)) - 1), bit -> _weight & shiftleft(1L, bit))"
    levels = aggregate_by(
        df.selectExpr(
            *keys, f"double({value}) AS _value", f"bigint({weight}) AS _weight"
        )
        .filter("_value IS NOT NULL AND _weight > 0")
        .selectExpr("*", f"explode(array_remove({powers}, 0L)) AS _power"),
        [*keys, "_power"],
        "count(*) * _power AS total",
        "min(_value) AS lowest",
        "max(_value) AS highest",
        f"percentile_approx(_value, {_midpoint_percentiles(num_points)}, {accuracy}) AS spaced",
    )

    def cumulative_weight(n: str) -> str:
        return f"(total DIV {num_points} * {n} + (total % {num_points} * {n} + {num_points // 2}) DIV {num_points})"

    point = f"named_struct('value', v, 'weight', {cumulative_weight('(n + 1)')} - {cumulative_weight('n')})"
    points = (
        f"filter(transform(spaced, (v, n) -> {point}), p -> p.weight > 0) AS points"
    )
    return merge_summaries(levels.selectExpr("*", points), keys)


def merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge a small number of summaries into one per key, without additional error.

    To limit the result size when merging many summaries, re-summarise their ``points`` instead.
    The errors of the two passes are then additive.
    """
    return aggregate_by(
        summaries,
        keys,
        "sum(total) AS total",
        "min(lowest) AS lowest",
        "max(highest) AS highest",
        "sort_array(flatten(collect_list(points))) AS points",
    )


def quantile(share: float) -> str:
    """Return SQL for a summary's first value whose cumulative weight reaches ``share * total``."""
    return f"""aggregate(
        points,
        named_struct('value', lowest, 'weight', 0L),
        (at, next) -> IF(at.weight >= {share}D * total, at,
            named_struct('value', next.value, 'weight', at.weight + next.weight))).value"""


def _midpoint_percentiles(num_points: int) -> str:
    return (
        f"array({', '.join(f'{(n + 0.5) / num_points}D' for n in range(num_points))})"
    )
