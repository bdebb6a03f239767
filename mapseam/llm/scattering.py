"""Assign occurrence numbers to duplicate rows without shuffling unique rows.

Rows are counted by their ``content`` hash, so counting shuffles no text. Duplicate hashes are
added to a Bloom filter of bounded size. A row that misses the filter is unique and stays in its
partition. The others are aggregated to one row and a count before the shuffle, then exploded
again. A false positive only causes a unique row to be shuffled unnecessarily.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline, struct

from mapseam.frames import aggregate_by
from mapseam.sources.scratch import stage_measured

# The filter is broadcast to every executor, so cap it at this many 64-bit words (32 MB).
MAX_FILTER_WORDS = 1 << 22
# Maximum number of copies of a row generated per block.
BLOCK_REPEATS = 1024
_HASHES_PER_WORD = 2


def number_duplicates(
    rows: DataFrame,
    *metadata_cols: str,
    filter_words: int = MAX_FILTER_WORDS,
    block_repeats: int = BLOCK_REPEATS,
) -> tuple[Callable[..., DataFrame], DataFrame]:
    """Return a function that builds the numbered rows, and a metadata-only DataFrame of them.

    ``repeat`` numbers identical rows from 1. The ``content`` column must be a 64-bit hash of the
    row. The metadata DataFrame has only ``content``, ``metadata_cols`` and ``repeat``, and is built
    without rescanning the input. Neither ``filter_words`` nor ``block_repeats`` affects the result.

    The returned function appends any aliased columns passed to it. Arrow UDF columns share one
    Python worker with the Bloom filter. Adding them afterwards would start a second worker in
    every task, and Spark would keep both alive, so later stages would load their models in each.
    """
    counts = aggregate_by(rows, ["content", *metadata_cols], "count(*) AS copies")
    stats_expr = "array(count_if(copies > 1), coalesce(max(copies), 0))"
    counts, (num_duplicated, max_copies) = stage_measured(counts, stats_expr)
    num_words = min(num_duplicated // _HASHES_PER_WORD + 1, filter_words)
    maybe_duplicate = _bloom_filter(counts.filter("copies > 1"), num_words)
    candidates = aggregate_by(
        rows.filter(maybe_duplicate), rows.columns, "count(*) AS copies"
    )

    def build_numbered_rows(*extra_cols: Column) -> DataFrame:
        # A generator expression stops Spark from evaluating the Bloom filter in a separate step.
        inlined = inline(array(struct(maybe_duplicate.alias("may_recur"), *extra_cols)))
        unique_df = (
            rows.selectExpr("*", "1L AS repeat")
            .select("*", inlined)
            .filter("NOT may_recur")
        )
        copies_df = _explode_copies(candidates, block_repeats, max_copies).select(
            "*", *extra_cols
        )
        return unique_df.drop("may_recur").unionByName(copies_df)

    return build_numbered_rows, _explode_copies(counts, block_repeats, max_copies)


def _bloom_filter(members: DataFrame, num_words: int) -> Column:
    """Build a predicate on ``content`` that matches all members, with few false positives."""
    indexed = members.selectExpr(
        f"pmod(shiftright(content, 6), {num_words}) AS word", "content"
    )
    word_bits = aggregate_by(
        indexed, ["word"], "bit_or(shiftleft(1L, int(content & 63))) AS bits"
    )
    word_bits = word_bits.toArrow()
    bitset = np.zeros(num_words, np.int64)
    bitset[word_bits["word"].to_numpy()] = word_bits["bits"].to_numpy()
    bitset_bc = members.sparkSession.sparkContext.broadcast(bitset)

    def might_contain(content_hashes: pa.Array) -> pa.Array:
        hashes = content_hashes.to_numpy()
        return pa.array(
            bitset_bc.value[(hashes >> 6) % num_words] >> (hashes & 63) & 1 == 1
        )

    return arrow_udf(might_contain, "boolean")("content")


def _explode_copies(counts: DataFrame, block_size: int, max_copies: int) -> DataFrame:
    """Explode each row into ``copies`` numbered rows, repartitioning blocks after the first.

    ``max_copies`` is an upper bound on ``copies``.
    """
    blocks = counts.selectExpr("*", "1L AS lowest")
    if max_copies > block_size:
        starts_expr = (
            f"explode(sequence({block_size + 1}L, copies, {block_size}L)) AS lowest"
        )
        overflow_blocks = counts.filter(f"copies > {block_size}").selectExpr(
            "*", starts_expr
        )
        # An explicit partition count stops AQE coalescing blocks, which are small until exploded.
        num_partitions = int(
            counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        blocks = blocks.union(overflow_blocks.repartition(num_partitions))
    repeat_expr = (
        f"explode(sequence(lowest, least(copies, lowest + {block_size - 1}))) AS repeat"
    )
    return blocks.selectExpr("*", repeat_expr).drop("copies", "lowest")
