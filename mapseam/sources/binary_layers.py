"""Encoding and decoding of layers whose geometry is stored as WKB (binary or hex) or WKT."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, isnull, when

from mapseam.errors import LayerError
from mapseam.frames import identifier
from mapseam.functions.text import sql_string_list
from mapseam.functions.wkb import (
    decoding_steps,
    from_hex,
    has_geopackage_header,
    to_ewkb_hex,
    to_package_hex,
    wkb_kind,
)
from mapseam.functions.wkb_batches import read_shapes, write_shapes
from mapseam.functions.wkt import is_wkt, parsing_steps, to_ewkt, wkt_kind
from mapseam.model import GEOMETRY_TYPE, TableSpec
from mapseam.sources.checks import check_columns
from mapseam.sources.scratch import measured

# Computes an aggregate in a single pass and returns the DataFrame (or a copy) with the result.
Measure = Callable[[DataFrame, str], tuple[DataFrame, Any]]

# Format name prefix for geometry that uses the GeoPackage encoding.
PACKAGED_PREFIX = "packaged "
_STORED = "_mapseam_stored"
_COPIED = "_mapseam_copied"


def get_encoded_type(
    layer: DataFrame, geometry: str | None = "geometria"
) -> str | None:
    """Return the geometry column's data type if it is 'binary' or 'string', otherwise None."""
    dtype = dict(layer.dtypes).get(geometry)
    return dtype if dtype in ("binary", "string") else None


def detect_geometry_format(
    layer: DataFrame, geometry: str | None = "geometria"
) -> str | None:
    """Detect the geometry format from the column type and the first non-null value.

    Returns 'wkt' for WKT, otherwise the result of ``get_encoded_type``, with
    ``PACKAGED_PREFIX`` prepended if the value has a GeoPackage header.
    """
    if not (encoded_type := get_encoded_type(layer, geometry)):
        return None
    column = identifier(geometry)
    format_expr = f"""CASE WHEN {has_geopackage_header(_bytes(layer, geometry))} THEN '{PACKAGED_PREFIX}{encoded_type}'
        WHEN {is_wkt(column) if encoded_type == "string" else "false"} THEN 'wkt' ELSE '{encoded_type}' END"""
    first_row = layer.filter(f"{column} IS NOT NULL").selectExpr(format_expr).first()
    return first_row[0] if first_row else encoded_type


def decode_layer(
    layer: DataFrame, geometry: str = "geometria", plain_srid: int | None = None
) -> DataFrame:
    """Decode the geometry column into a struct, with null for values that cannot be parsed.

    A string column may mix hex WKB and WKT. The format used in database dumps is decoded in
    Arrow batches, and only the remaining values fall back to the slower column expressions.
    """
    decode_udf = arrow_udf(read_shapes, GEOMETRY_TYPE)
    layer = layer.withColumn(_COPIED, decode_udf(expr(_bytes(layer, geometry))))
    layer = layer.withColumn(geometry, when(isnull(_COPIED), col(identifier(geometry))))
    steps = decoding_steps(_bytes(layer, geometry), plain_srid)
    decoded_cols = [_COPIED, [*steps][-1]]
    if get_encoded_type(layer, geometry) == "string":
        steps |= parsing_steps(identifier(geometry), plain_srid)
        decoded_cols.append([*steps][-1])
    steps["_any_shape"] = f"coalesce({', '.join(decoded_cols)})"
    for step_name, step_expr in steps.items():
        # A generator prevents Spark from re-evaluating the expression for every reference.
        layer = layer.selectExpr(
            "*", f"inline(array(struct({step_expr}))) AS {step_name}"
        )
    return layer.withColumn(geometry, col(step_name)).drop(_COPIED, *steps)


def encode_layer(
    layer: DataFrame,
    geometry: str = "geometria",
    form: str = "binary",
    big_endian: str = "false",
) -> DataFrame:
    """Encode the geometry as WKB or WKT. See ``detect_geometry_format`` for ``form`` values."""
    if form == "wkt":
        return layer.withColumn(geometry, expr(to_ewkt(identifier(geometry))))
    to_hex = to_package_hex if form.startswith(PACKAGED_PREFIX) else to_ewkb_hex
    hex_expr = to_hex(identifier(geometry), big_endian)
    return layer.withColumn(
        geometry, expr(f"unhex({hex_expr})" if form.endswith("binary") else hex_expr)
    )


def to_ewkb_hex_batched(geometry: str) -> Column:
    """Encode a geometry column as hex EWKB in Arrow batches, falling back to ``to_ewkb_hex``."""
    batch_encoded = arrow_udf(write_shapes, "string")(col(identifier(geometry)))
    return coalesce(batch_encoded, expr(to_ewkb_hex(identifier(geometry))))


def validate_and_decode_layer(
    name: str,
    stored_df: DataFrame,
    spec: TableSpec,
    plain_srid: int | None = None,
    measure: Measure | None = measured,
) -> DataFrame:
    """Validate a table's required columns and decode its geometry if it is encoded.

    If ``measure`` is provided, every encoded geometry is validated eagerly. A malformed value
    or an unexpected geometry type raises ``LayerError`` with the table name and row key.
    """
    if not get_encoded_type(stored_df, spec.geometry):
        return check_columns(name, stored_df, spec.required)
    decoded_df = decode_layer(
        stored_df.withColumn(_STORED, col(spec.geometry)), spec.geometry, plain_srid
    )
    check_columns(name, decoded_df, spec.required)
    if not measure:
        return decoded_df.drop(_STORED)
    text_expr = (
        _STORED if get_encoded_type(decoded_df, _STORED) == "string" else "string(NULL)"
    )
    kind_expr = f"coalesce({spec.geometry}.kind, {wkb_kind(_bytes(decoded_df, _STORED))}, {wkt_kind(text_expr)})"
    error_expr = f"""CASE WHEN {kind_expr} NOT IN ({sql_string_list(spec.kinds)})
            THEN 'a geometry of kind ' || {kind_expr} || ', not {" or ".join(spec.kinds)},'
        WHEN {spec.geometry} IS NULL AND {_STORED} IS NOT NULL
            THEN 'malformed ' || IF({is_wkt(text_expr)}, 'text', 'binary') || ' geometry' END"""
    first_error_expr = (
        f"min(IF({_STORED} IS NULL, NULL, array(string({spec.key}), {_STORED})))"
    )
    layer, first_error = measure(
        decoded_df.withColumn(_STORED, expr(error_expr)), first_error_expr
    )
    if first_error:
        raise LayerError(
            f"table {name} holds {first_error[1]} at {spec.key} {first_error[0]}"
        )
    return layer.drop(_STORED)


def match_stored_format(
    stored_df: DataFrame, layer: DataFrame, geometry: str | None
) -> DataFrame:
    """Encode the layer's geometry in the stored table's format, if that table is encoded."""
    is_decoded = geometry in layer.columns and not get_encoded_type(layer, geometry)
    stored_format = is_decoded and detect_geometry_format(stored_df, geometry)
    return encode_layer(layer, geometry, stored_format) if stored_format else layer


def _bytes(layer: DataFrame, column: str) -> str:
    is_text = get_encoded_type(layer, column) == "string"
    return from_hex(identifier(column)) if is_text else identifier(column)
