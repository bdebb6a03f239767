"""Fail-fast schema and geometry validation for input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame

from mapseam.errors import LayerError
from mapseam.frames import union_all
from mapseam.functions.text import sql_string_list
from mapseam.model import TABLES
from mapseam.sources.scratch import measured


def check_columns(
    name: str, df: DataFrame, required: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Validate the ``required`` columns (by default from ``TABLES[name]``) and return ``df``."""
    actual_types = {column.name: column.dataType.simpleString() for column in df.schema}
    for column, allowed_types in (required or TABLES[name].required).items():
        if column not in actual_types:
            raise LayerError(f"table {name} has no column {column}")
        if actual_types[column] not in allowed_types:
            raise LayerError(
                f"column {column} of table {name} is {actual_types[column]}, not {' or '.join(allowed_types)}"
            )
    return df


def check_geometries(
    layers: Mapping[str, DataFrame],
    srid: int | None = None,
    tables: Mapping[str, str] | None = None,
) -> None:
    """Fail on an unexpected geometry type, mixed SRIDs, or an SRID other than ``srid`` if given.

    Only the kind and srid fields are scanned. ``tables`` maps layers to the names used in errors.
    """
    metadata_dfs = []
    for name, layer in layers.items():
        spec = TABLES[name]
        if spec.geometry:
            kind_expr = f"coalesce({spec.geometry}.kind, 'null')"
            metadata_dfs.append(
                layer.filter(f"{spec.geometry} IS NOT NULL").selectExpr(
                    f"'{name}' AS layer",
                    f"IF({kind_expr} IN ({sql_string_list(spec.kinds)}), NULL, {kind_expr}) AS wrong_kind",
                    f"coalesce({spec.geometry}.srid, 0) AS srid",
                )
            )
    names = sorted(layers)
    agg_exprs = (
        f"string({agg_func}(IF(layer = '{name}', {column}, NULL)))"
        for name in names
        for agg_func, column in (
            ("min", "wrong_kind"),
            ("min", "srid"),
            ("max", "srid"),
        )
    )
    _, stats = measured(union_all(metadata_dfs), f"array({', '.join(agg_exprs)})")
    for name, (wrong_kind, *srid_bounds) in zip(names, batched(stats, 3)):
        table_name = tables[name] if tables else name
        if wrong_kind is not None:
            allowed_kinds = " or ".join(TABLES[name].kinds)
            raise LayerError(
                f"table {table_name} holds a geometry of kind {wrong_kind}, not {allowed_kinds}"
            )
        for actual_srid in map(int, filter(None, srid_bounds)):
            srid = actual_srid if srid is None else srid
            if actual_srid != srid:
                raise LayerError(
                    f"table {table_name} holds a geometry in srid {actual_srid}, not {srid}"
                )
