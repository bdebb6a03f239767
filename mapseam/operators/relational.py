"""Non-spatial filters, joins and row numbering based on keys and codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mapseam.frames import star_except, identifier, aggregate_by, union_all, with_prefix
from mapseam.functions.text import sql_string_list
from mapseam.model import GROUND_LEVEL
from mapseam.sources.scratch import BucketSpec, stage

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_INDEX_BITS = 33


def union_layers(layers: Mapping[str, DataFrame], *attributes: str) -> DataFrame:
    """Union layers into ``layer, identificador, geometria`` plus the given attributes."""
    return union_all(
        layer.selectExpr(
            f"{sql_string_list([name])} AS layer",
            "identificador",
            "geometria",
            *attributes,
        )
        for name, layer in layers.items()
    )


def filter_ground_level(
    df: DataFrame, level_col: str, keep_unknown: bool = False
) -> DataFrame:
    """Keep rows whose level equals the ground code, plus null levels if ``keep_unknown`` is set."""
    null_clause = f" OR {level_col} IS NULL" if keep_unknown else ""
    return df.filter(f"{level_col} = '{GROUND_LEVEL}'{null_clause}")


def exclude_codes(df: DataFrame, column: str, codes: Sequence[str]) -> DataFrame:
    """Keep rows where ``column`` is not null and not in ``codes``."""
    return df.filter(
        f"{column} NOT IN ({sql_string_list(codes)})"
        if codes
        else f"{column} IS NOT NULL"
    )


def linked_attribute(links: DataFrame, roads: DataFrame, column: str) -> DataFrame:
    """Return one row per link with its edge's ``identificador`` and its road's ``column``.

    The value is null if the link has no matching road.
    """
    road_values = roads.selectExpr("identificador AS seg_via_rodov_id", column)
    return (
        links.filter("via_rodov_limite_id IS NOT NULL")
        .select("seg_via_rodov_id", "via_rodov_limite_id")
        .join(road_values, "seg_via_rodov_id", "left")
        .selectExpr("via_rodov_limite_id AS identificador", column)
    )


def filter_unlinked(
    layer: DataFrame,
    links: DataFrame,
    link_key: str = "via_rodov_limite_id",
    deduplicate_links: bool = True,
) -> DataFrame:
    """Keep rows that no link references, optionally deduplicating link keys first to avoid skew."""
    linked_ids = links.selectExpr(f"{link_key} AS _linked")
    linked_ids = linked_ids.distinct() if deduplicate_links else linked_ids
    return layer.join(linked_ids, expr("identificador = _linked"), "left_anti")


def replace_geometry(
    layer: DataFrame,
    changes: DataFrame,
    key: str = "identificador",
    geometry: str = "geometria",
) -> DataFrame:
    """Update the geometry of each row that has a matching key in ``changes``."""
    updates = changes.selectExpr(f"{key} AS _changed", f"{geometry} AS _geometry")
    return (
        layer.join(updates, expr(f"{key} = _changed"), "left")
        .withColumn(geometry, expr(f"IF(_changed IS NULL, {geometry}, _geometry)"))
        .drop("_changed", "_geometry")
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, using an aggregate so that hot keys are reduced map-side."""
    value_cols = ", ".join(identifier(name) for name in df.columns if name not in keys)
    latest = f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS _last"
    return aggregate_by(df, keys, latest).selectExpr(*keys, "_last.*")


def null_safe_filter_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on the join keys."""
    join_condition = " AND ".join(f"{key} <=> _other_{key}" for key in keys)
    return left.join(
        with_prefix(right.select(*keys), "_other_"), expr(join_condition), how
    )


def apply_changes(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert the changed rows and remove those marked ``deleted``."""
    upserts = changes.filter("NOT deleted").drop("deleted")
    return null_safe_filter_join(df, changes, keys, "left_anti").unionByName(upserts)


def with_row_id(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str = "id",
    stands_for: str | None = None,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Assign sequential IDs 1..n in the given order, without a single-partition window.

    Rows are range-partitioned, sorted and staged, and each partition is offset by the sizes of
    the preceding ones. One count per shuffle partition is collected to the driver. With
    ``stands_for``, each row gets the next available ID and reserves that many IDs (possibly zero).
    With ``buckets``, the ordering must have no ties, so that task retries assign the same IDs.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = sorted_df.selectExpr("*", "monotonically_increasing_id() AS _serial")
    if stands_for:
        # Add one copy of each row per reserved ID, re-index, then subtract the original row index.
        weighted_serial = f"_counted - (_serial & {2**_ROW_INDEX_BITS - 1}) AS _serial"
        indexed_df = (
            indexed_df.selectExpr("*", f"explode(sequence(0, {stands_for})) AS _copy")
            .selectExpr("*", "monotonically_increasing_id() AS _counted")
            .filter("_copy = 0")
            .selectExpr(star_except("_serial", "_copy", "_counted"), weighted_serial)
        )
    indexed_df = (
        buckets.stage(buckets.deal(indexed_df)) if buckets else stage(indexed_df)
    )
    partition_id = f"CAST(shiftright(_serial, {_ROW_INDEX_BITS}) AS int)"
    partition_sizes = dict(
        indexed_df.groupBy(expr(partition_id))
        .agg(expr(f"sum({stands_for or 1})"))
        .collect()
    )
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=1,
    )
    partition_offset = f"array({', '.join(f'{n}L' for n in offsets)})[{partition_id}]"
    row_id = f"{partition_offset} + (_serial & {2**_ROW_INDEX_BITS - 1})"
    return indexed_df.selectExpr(f"{row_id} AS {id_col}", star_except("_serial"))
