"""Distributed prefix sums and ordered sharding for tables too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
)

from mapseam.frames import aggregate_by
from mapseam.llm.documents import CONTENT_HASH, select_texts, total_order_keys
from mapseam.llm.ragged import ROW_BYTES
from mapseam.llm.scattering import number_duplicates
from mapseam.sources.scratch import scratch_scope, stage, stage_measured

SHARD_BYTES = 8 << 20
# The shard boundaries are sent to every task; this limit keeps them within 4 MB.
MAX_SHARDS = 1 << 18


def with_running_totals(
    df: DataFrame, order_cols: Sequence[str | Column], **sum_exprs: str
) -> DataFrame:
    """Add one column per keyword with the sum of its SQL expression over all preceding rows.

    The rows are range-partitioned and staged. Each partition computes a local prefix sum and
    adds the total of the preceding partitions. The offsets table has one row per shuffle partition.
    """
    partitioned_df = stage(
        df.repartitionByRange(*order_cols).withColumn("_range", spark_partition_id())
    )
    preceding_rows = (Window.unboundedPreceding, -1)
    global_window = Window.orderBy("_range").rowsBetween(*preceding_rows)
    partition_window = (
        Window.partitionBy("_range").orderBy(*order_cols).rowsBetween(*preceding_rows)
    )

    def running_total(expr: str, window: Window) -> Column:
        return coalesce(F.sum(F.expr(expr)).over(window), lit(0))

    agg_exprs = (f"sum({sql}) AS _{name}" for name, sql in sum_exprs.items())
    totals_df = aggregate_by(partitioned_df, ["_range"], *agg_exprs)
    offsets_df = totals_df.withColumns(
        {f"_{name}": running_total(f"_{name}", global_window) for name in sum_exprs}
    )
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *df.columns,
        *(
            (col(f"_{name}") + running_total(sql, partition_window)).alias(name)
            for name, sql in sum_exprs.items()
        ),
    )


def ordered_shards(
    docs: DataFrame,
    order_by: str | None,
    shard_bytes: int = SHARD_BYTES,
    max_shards: int = MAX_SHARDS,
) -> DataFrame:
    """Return ``shard, doc_id, doc_order, text``, with shard n sorted within partition n.

    ``order_by`` is an integer SQL expression. Nulls sort last, and ties are broken by a
    hash of id and text. ``None`` selects a hash order in which each duplicate row gets its own
    sort key. Shard boundaries come from exact byte counts, so they are deterministic and
    independent of the input partitioning. The target size is ``shard_bytes`` of text, increased
    as needed to stay within ``max_shards``. Computing the boundaries shuffles no text, and
    numbering duplicates shuffles only the duplicated texts.
    """
    spark = docs.sparkSession
    keyed_df = select_texts(
        docs, f"bigint({order_by or 'NULL'}) AS doc_order"
    ).selectExpr(
        "*", f"{CONTENT_HASH} AS content", f"octet_length(text) + {ROW_BYTES}L AS bytes"
    )
    order_expr = "doc_order"
    select_with = partial(keyed_df.select, "*")
    metadata_df = keyed_df
    if order_by is None:
        order_expr, (select_with, metadata_df) = (
            "xxhash64(content, repeat)",
            number_duplicates(keyed_df, "bytes"),
        )
    signed_key, tiebreaker = total_order_keys(order_expr, "content")
    hex_key = " || ".join(
        f"lpad(hex({key}), 16, '0')"
        for key in (f"{signed_key} ^ {-(2**63)}", tiebreaker)
    )
    sort_key = f"unhex({hex_key})"
    with scratch_scope(spark):
        sizes_df = metadata_df.selectExpr(f"{sort_key} AS place", "bytes")
        sizes_df, total_bytes = stage_measured(sizes_df, "coalesce(sum(bytes), 0)")
        shard_size = max(shard_bytes, total_bytes // max_shards + 1)
        offsets_df = with_running_totals(sizes_df, ["place"], before="bytes")
        boundary_df = offsets_df.filter(
            f"(before + bytes) div {shard_size} > before div {shard_size}"
        ).select("place")
        boundaries = np.sort(
            np.array([bytes(row.place) for row in boundary_df.collect()], "S16")
        )

    def assign_shards(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, np.array(sort_keys.to_pylist(), "S16")),
            pa.int32(),
        )

    return (
        select_with(arrow_udf(assign_shards, "int")(F.expr(sort_key)).alias("shard"))
        .selectExpr(
            "doc_id",
            "text",
            f"{order_expr} AS doc_order",
            "shard",
            f"{sort_key} AS place",
        )
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("place")
        .drop("place")
    )
