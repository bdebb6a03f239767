"""Stored aggregates that are updated incrementally with each batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from mapseam.frames import aggregate_by
from mapseam.operators.relational import null_safe_filter_join
from mapseam.sources.database import Database, Merge


def build_aggregate_merge(
    db: Database,
    table: str,
    deltas: DataFrame,
    key_columns: Sequence[str],
    aggregations: Mapping[str, str],
    drop_when: str = "false",
) -> dict[str, Merge]:
    """Build a merge that combines ``deltas`` with the stored aggregates of the affected keys only.

    ``aggregations`` maps each column to its aggregate function. Aggregated rows that match
    ``drop_when`` are deleted.
    """
    deltas = deltas.select(*key_columns, *aggregations)
    if table in db.published:
        affected_keys = deltas.select(*key_columns).distinct()
        deltas = deltas.unionByName(
            null_safe_filter_join(
                db.read(table), affected_keys, key_columns, "left_semi"
            )
        )
    totals = aggregate_by(
        deltas,
        key_columns,
        *(f"{func}({name}) AS {name}" for name, func in aggregations.items()),
    )
    return {
        table: Merge(totals.selectExpr("*", f"{drop_when} AS deleted"), key_columns)
    }
