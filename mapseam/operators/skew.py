"""Equi-joins on skewed join keys.

Adaptive query execution (AQE) splits partitions by size in bytes, which works for lookups. In
a many-to-many join, a key's cost is the product of its row counts, so it becomes expensive long
before its partition is large. Such keys are detected by sampling and salted. This only
redistributes work between tasks: the plan and the result do not depend on the sample, and an
empty table of skewed keys has no effect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mapseam.frames import star_except, identifier, aggregate_by, union_all
from mapseam.sources.scratch import union_rare_branch, stage_rare_rows

# Maximum rows per join key on one side before the key is considered skewed.
KEY_CAPACITY = 2048
SAMPLE_RATE = 1 / 32


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table with unique keys, allowing AQE to split skewed partitions.

    AQE splits a large partition only if both sides of the join come directly from a
    shuffle, which is not the case for a table aggregated on the join key. Joining on a
    struct of the keys forces that shuffle. It also makes the comparison null-safe.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " = ".join(
        f"struct({', '.join(f'{name} AS {key}' for name, key in zip(names, keys))})"
        for names in (keys, key_aliases.values())
    )
    joined = rows.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_is_unique: bool = False,
) -> DataFrame:
    """Run an inner equi-join, salting keys that are skewed on either side across many tasks.

    The rows of a skewed key are hashed into blocks, and each pair of left and right blocks
    gets its own salted join key. The right side is not sampled if ``right_is_unique`` is set.
    """
    keys = list(keys)
    samples = [
        sample_for_skew(left),
        right.limit(0) if right_is_unique else sample_for_skew(right),
    ]
    skewed_keys = find_skewed_keys(samples, keys)
    blocks = skewed_keys.selectExpr(
        *keys, *(f"int(load_{n}) + 1 AS _blocks_{n}" for n in (0, 1))
    )

    def salt(rows: DataFrame, side: int) -> DataFrame:
        row_hash = f"xxhash64({', '.join(map(identifier, rows.columns))})"
        return rows.join(blocks, keys).selectExpr(
            star_except("_blocks_0", "_blocks_1"),
            f"int(pmod({row_hash}, _blocks_{side})) AS _block_{side}",
            f"explode(sequence(0, _blocks_{1 - side} - 1)) AS _block_{1 - side}",
        )

    def join_salted() -> DataFrame:
        pairs = salt(left, 0).join(
            salt(right, 1).hint("merge"), [*keys, "_block_0", "_block_1"]
        )
        return pairs.drop("_block_0", "_block_1")

    unskewed_left, unskewed_right = (
        df.join(skewed_keys, keys, "left_anti") for df in (left, right)
    )
    return union_rare_branch(
        unskewed_left.join(unskewed_right.hint("merge"), keys), skewed_keys, join_salted
    )


def assign_block_pairs(
    rows: DataFrame, keys: Sequence[str], capacities: float
) -> DataFrame:
    """Assign rows to bounded-size groups so that any two rows with equal keys share a group.

    A group is identified by the keys and ``_pairing``. A key with more than
    ``capacities * KEY_CAPACITY`` rows is hashed into blocks, and each block pair forms a group.
    """
    skewed_keys = find_skewed_keys(
        [sample_for_skew(rows)], keys, capacities=[capacities]
    )
    num_blocks = "coalesce(int(load_0) + 1, 1)"
    row_block = f"pmod(xxhash64({', '.join(map(identifier, rows.columns))}), {num_blocks}) AS _own"
    salted = rows.join(skewed_keys, list(keys), "left").selectExpr(
        *rows.columns, row_block, f"explode(sequence(0, {num_blocks} - 1)) AS _other"
    )
    pair_id = "shiftleft(least(_own, _other), 32) + greatest(_own, _other) AS _pairing"
    return salted.selectExpr(*rows.columns, pair_id)


def may_exceed_capacity(rows: int, capacities: float) -> bool:
    """Return whether one key could exceed the skew threshold, given the total row count."""
    return rows > KEY_CAPACITY * capacities


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample a DataFrame for use with ``find_skewed_keys``."""
    return rows.sample(SAMPLE_RATE, seed=0)


def find_skewed_keys(
    samples: Sequence[DataFrame],
    keys: Sequence[str],
    extents: Sequence[str] | None = None,
    capacities: Sequence[float] | None = None,
) -> DataFrame:
    """Return a staged table of the keys that exceed the skew threshold on any side.

    ``capacities`` sets each side's threshold as a multiple of ``KEY_CAPACITY`` (default 1).
    For side n, ``load_n`` is the estimated row count divided by the threshold, and ``extent_n``
    is the mean of its ``extents`` expression. Spark knows the staged table's size and
    broadcasts it only if it is small.
    """
    sides = range(len(samples))
    sample = union_all(
        df.selectExpr(*keys, f"{n} AS _side", f"{extent} AS _extent")
        for n, df, extent in zip(sides, samples, extents or ["0D"] * len(samples))
    )
    thresholds = [
        SAMPLE_RATE * KEY_CAPACITY * n for n in capacities or [1] * len(samples)
    ]
    key_stats = aggregate_by(
        sample,
        keys,
        *(f"count_if(_side = {n}) / {thresholds[n]}D AS load_{n}" for n in sides),
        *(f"avg(IF(_side = {n}, _extent, NULL)) AS extent_{n}" for n in sides),
    )
    return stage_rare_rows(
        key_stats.filter(" OR ".join(f"load_{n} > 1" for n in sides))
    )
