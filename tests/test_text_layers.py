"""Tests for layers with geometry encoded as well-known text (WKT)."""

import random
import struct
from math import isfinite
from pathlib import Path

import duckdb
import pytest

from mapseam.errors import LayerError
from mapseam.model import SRID
from mapseam.plans.snapping import snap_export
from mapseam.sources.binary_layers import encode_layer
from tests.bruteforce.binary import pack
from tests.tables import geometries, line
from tests.test_binary_layers import SHAPES, decode_geometries, write_export


def plain_text(shape):
    """Convert a geometry to WKT without an SRID, using DuckDB as an independent encoder."""
    sql = "SELECT ST_AsText(ST_GeomFromWKB(?))"
    return shape and duckdb.execute(sql, [pack(shape, plain=True)]).fetchone()[0]


def test_decodes_duckdb_wkt_mixed_with_hex_ewkb(spark):
    values = [*map(plain_text, SHAPES), pack(SHAPES[0]).hex()]
    expected_wkt_shapes = [shape and shape | {"srid": 3763} for shape in SHAPES]
    assert decode_geometries(spark, values, plain_srid=3763) == [
        *expected_wkt_shapes,
        SHAPES[0],
    ]


def test_wkt_round_trip_is_lossless_in_spark_and_duckdb(spark, layer):
    random_doubles = filter(
        isfinite, struct.unpack("9000d", random.Random(5).randbytes(72_000))
    )
    shapes = [
        line() | {"parts": [[[{"x": n, "y": -n, "z": n} for n in random_doubles]]]},
        *SHAPES,
    ]
    ewkt_values = geometries(encode_layer(layer(*shapes), form="wkt"))
    assert decode_geometries(spark, ewkt_values) == shapes
    for ewkt, shape in zip(ewkt_values[:-1], shapes):
        duckdb_result = duckdb.execute(
            "SELECT ST_AsText(?::GEOMETRY)", [ewkt.partition(";")[2]]
        )
        assert duckdb_result.fetchone() == (plain_text(shape),)


def test_wkt_parser_ignores_case_whitespace_and_empty_members(spark):
    ring = "0 0 1,9 0 1,9 9 1,0 0 1"
    wkt_variants = [
        f"SRID=5016;MULTIPOLYGON Z ((({ring})))",
        f"SRID=5016;MULTIPOLYGON((({ring})))",
        "  srid = 5016 ; multipolygonz\n( ( (0. .0 +1 ,\t9e0  0 1, 9 9 1, 0 0 1 ) ) ) ",
        f"MultiPolygon (EMPTY, empty, (({ring})), EMPTY)",
    ]
    vertices = [
        dict(zip("xyz", map(float, coords.split()))) for coords in ring.split(",")
    ]
    expected = {"kind": "MultiPolygon", "srid": SRID, "parts": [[vertices]]}
    assert decode_geometries(spark, wkt_variants, plain_srid=SRID) == [expected] * len(
        wkt_variants
    )


def test_invalid_wkt_decodes_to_null(spark):
    valid_wkt = "SRID=5016;MULTIPOLYGON(((0 0,9 0,9 9,0 0),(6 2,7 2,7 3,6 2)),((0 0,1 0,1 1,0 0)))"
    # All of these are deliberately malformed or unsupported.
    invalid_wkts = [
        *(valid_wkt[:end] for end in range(len(valid_wkt))),
        *(
            valid_wkt[:i] + valid_wkt[i + 1 :]
            for i, char in enumerate(valid_wkt)
            if char in "(),;="
        ),
        valid_wkt + ")",
        valid_wkt + " x",
        "LINESTRING (0 0)",
        "LINESTRING ()",
        "LINESTRING (EMPTY)",
        "LINESTRING (0 0, 1 1),(2 2, 3 3)",
        "LINESTRING (0 0, 1 1 1)",
        "LINESTRING (0 0 1, 1 1)",
        "LINESTRING Z (0 0, 1 1)",
        "LINESTRING M (0 0 1, 1 1 1)",
        "LINESTRING (0 0 1 1, 1 1 1 1)",
        "LINESTRING (0 0, NaN 1)",
        "LINESTRING (0 0, 1e999 1)",
        "LINESTRING (0 0, 1d 1)",
        "MULTILINESTRING ((0 0, EMPTY, 1 1))",
        "POLYGON ((0 0, 9 0, 9 9, 0 1))",
        "POLYGON (0 0, 9 0, 9 9, 0 0)",
        "POINT (1 1)",
    ]
    valid_result, *invalid_results = decode_geometries(
        spark, [valid_wkt, *invalid_wkts]
    )
    assert list(map(len, valid_result["parts"])) == [2, 1]
    assert [wkt for wkt, shape in zip(invalid_wkts, invalid_results) if shape] == []


@pytest.mark.parametrize(
    ("value", "message"),
    [
        ("SRID=5016;LINESTRING (0 0, 1", "malformed text geometry at identificador"),
        ("SRID=5016;POINT (0 0)", "a geometry of kind Point, not LineString"),
        ("SRID=3763;LINESTRING (0 0 5, 1 1 5)", "a geometry in srid 3763, not 5016"),
    ],
    ids=["cut short", "point", "foreign"],
)
def test_invalid_wkt_fails_job_before_any_write(
    spark, tmp_path, output, value, message
):
    export_dir = write_export(tmp_path / "export", plain_text, contours=value)
    with pytest.raises(LayerError, match=f"table contours holds {message}"):
        snap_export(spark, export_dir, output, plain_srid=SRID)
    assert not Path(output).exists()
