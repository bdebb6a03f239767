"""Tests for layers that store geometry as well-known binary (WKB)."""

import random
import struct
from math import inf, isfinite, nextafter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mapseam.errors import LayerError
from mapseam.model import SRID
from mapseam.plans.snapping import snap_export
from mapseam.plans.validation import validate_layers
from mapseam.sources.binary_layers import (
    decode_layer,
    encode_layer,
    match_stored_format,
)
from tests.bruteforce.binary import pack, package
from tests.scene import SCENE
from tests.tables import geometries, line, polygon, write_database

RING = "0.0001 0, 9 0, 9 9, 0.0001 0"
HOLE = "6 2, 7 2, 7 3, 6 2"
TWO_PARTS = polygon(RING, HOLE)["parts"] + polygon(RING)["parts"]
SHAPES = [
    line(RING),
    line(RING, z=None),
    line("1 1 -999, 2 2", z=None),
    line(RING, HOLE, srid=-1),
    line(*[HOLE] * 600),
    polygon(RING, *[HOLE] * 512, z=None),
    {"kind": "MultiPolygon", "srid": SRID, "parts": TWO_PARTS},
    *(line() | {"kind": kind} for kind in ("LineString", "Polygon", "MultiPolygon")),
    None,
]


def decode_geometries(spark, values, **options):
    table = pa.table({"identificador": range(len(values)), "geometria": values})
    return geometries(decode_layer(spark.createDataFrame(table), **options))


def write_export(folder, encode=pack, **overrides):
    """Write the scene with binary geometry; ``overrides`` replaces a table's first geometry."""
    write_database(folder, **SCENE)
    for name in ("water_areas", "contours", "structures"):
        table = pq.read_table(f"{folder}/{name}.parquet")
        values = [encode(row["geometria"]) for row in SCENE[name]]
        values[0] = overrides.get(name, values[0])
        table = table.set_column(
            table.column_names.index("geometria"), "geometria", [values]
        )
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def test_decodes_all_wkb_variants_and_byte_orders(spark):
    variants = [{}, {"big": True}, {"flip_members": True}, {"big": True, "plain": True}]
    values = [pack(shape, **variant) for variant in variants for shape in SHAPES]
    with_default_srid = [shape and shape | {"srid": 3763} for shape in SHAPES]
    assert (
        decode_geometries(spark, values, plain_srid=3763)
        == 3 * SHAPES + with_default_srid
    )
    hex_wkb = pack(SHAPES[0]).hex()
    hex_values = [
        hex_wkb,
        hex_wkb.upper(),
        "\\x" + hex_wkb,
        hex_wkb[1:],
        "zz" + hex_wkb[2:],
    ]
    assert decode_geometries(spark, hex_values) == 3 * SHAPES[:1] + [None, None]


def test_encodes_interoperable_wkb_in_both_byte_orders(layer):
    df = encode_layer(
        layer(*SHAPES, *SHAPES), big_endian=f"identificador >= {len(SHAPES)}"
    )
    encoded = geometries(df)
    assert encoded == [
        pack(shape, big_endian) for big_endian in (False, True) for shape in SHAPES
    ]
    (wkt,) = duckdb.execute(
        "SELECT ST_AsText(ST_GeomFromWKB(?))", [encoded[1]]
    ).fetchone()
    assert wkt.startswith("LINESTRING (300000.0001 3400000, 300009 3400000,")


def test_decodes_geopackage_geometry_with_any_envelope_unless_corrupt(spark):
    variants = [
        (False, ""),
        (True, "xy"),
        (False, "xyz"),
        (True, "xym"),
        (False, "xyzm"),
    ]
    values = [package(s, *variant) for variant in variants for s in SHAPES]
    blob = package(SHAPES[0])
    # Deliberately corrupted: truncated, unsupported version, unknown envelope, extension flag set.
    corrupt = [blob[:end] for end in range(len(blob))]
    corrupt += [b"GP" + header + blob[4:] for header in (b"\1\3", b"\0\x0b", b"\0\x23")]
    expected = [s | {"srid": 3763} if s and s["srid"] == -1 else s for s in SHAPES]
    assert decode_geometries(
        spark, values + corrupt, plain_srid=3763
    ) == 5 * expected + [None] * len(corrupt)


def test_encodes_geopackage_geometry_in_stored_format(spark, layer):
    expected = list(map(package, SHAPES))
    for values in (expected, [value and value.hex().upper() for value in expected]):
        stored_df = spark.createDataFrame(pa.table({"geometria": values[::-1]}))
        assert (
            geometries(match_stored_format(stored_df, layer(*SHAPES), "geometria"))
            == values
        )


def test_doubles_round_trip_bit_for_bit(spark, layer):
    rng = random.Random(5)
    samples = struct.unpack("4000d", rng.randbytes(32_000))
    powers = [2.0**n for n in range(-1074, 1024)]
    adjacent = [nextafter(power, towards) for power in powers for towards in (0, inf)]
    numbers = [
        0.0,
        -0.0,
        nextafter(inf, 0),
        *powers,
        *adjacent,
        *filter(isfinite, samples),
    ]
    shape = line() | {"parts": [[[{"x": n, "y": -n, "z": n} for n in numbers]]]}
    assert geometries(encode_layer(layer(shape))) == [pack(shape)]
    assert pack(*decode_geometries(spark, [pack(shape)])) == pack(shape)


def test_corrupt_wkb_decodes_to_null(spark):
    multipolygon_wkb = pack(SHAPES[6])
    line_wkb = pack(SHAPES[0])
    # All of these are deliberately corrupted.
    corrupt = [
        *(multipolygon_wkb[:end] for end in range(len(multipolygon_wkb))),
        multipolygon_wkb + b"\0",
        b"\2" + line_wkb[1:],
        line_wkb[:4] + b"\xe0" + line_wkb[5:],
        line_wkb[:9] + b"\xff" * 4 + line_wkb[13:],
        multipolygon_wkb[:9] + b"\xff" * 4 + multipolygon_wkb[13:],
        multipolygon_wkb[:1] + b"\5" + multipolygon_wkb[2:],
        pack(line("1 1")),
        pack(line([(1, 1), (inf, 1)])),
        pack(line("1 1, nan 1")),
        pack(polygon("0 0, 9 0, 9 9, 0 1")),
    ]
    assert decode_geometries(spark, corrupt) == [None] * len(corrupt)


@pytest.mark.parametrize(
    ("table", "value", "message"),
    [
        (
            "structures",
            pack(polygon(RING))[:-1],
            "malformed binary geometry at identificador 1",
        ),
        (
            "contours",
            struct.pack("<BIdd", 1, 1, 0, 0),
            "a geometry of kind Point, not LineString",
        ),
        ("water_areas", pack(line(RING)), "a geometry of kind LineString, not Polygon"),
        ("contours", pack(line(RING, srid=3763)), "a geometry in srid 3763, not 5016"),
        ("contours", pack(line(RING), plain=True), "a geometry in srid 0, not 5016"),
    ],
    ids=["cut short", "point", "line for polygon", "foreign", "no srid"],
)
def test_invalid_export_fails_before_any_write(
    spark, tmp_path, output, table, value, message
):
    with pytest.raises(LayerError, match=f"table {table} holds {message}"):
        snap_export(spark, write_export(tmp_path / "export", **{table: value}), output)
    assert not Path(output).exists()
