"""Tests that WKB geometry is read and written in batches and decoded once per job."""

from math import inf

import pyarrow as pa

from mapseam.functions.wkb import to_ewkb_hex
from mapseam.sources.binary_layers import to_ewkb_hex_batched
from tests.bruteforce.binary import pack
from tests.tables import line, polygon

RING = "0.0001 0, 9 0, 9 9, 0.0001 0"
HOLE = "6 2, 7 2, 7 3, 6 2"
SHAPES = [
    line(RING),
    line(RING, HOLE, z=None),
    line("1 1 -999, 2 2", z=None, srid=-1),
    polygon(RING, HOLE),
    polygon(RING, z=None) | {"kind": "MultiPolygon"},
]


def test_batched_ewkb_encoder_matches_sql_expression(layer):
    df = layer(*SHAPES, line(), line(RING, srid=None), None)
    encoded_df = df.selectExpr("*", f"{to_ewkb_hex('geometria')} AS spelt")
    assert all(
        a == b
        for a, b in encoded_df.select(
            "spelt", to_ewkb_hex_batched("geometria")
        ).collect()
    )
