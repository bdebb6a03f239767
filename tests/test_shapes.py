"""Tests for row-level geometry transformations, filters and row ID assignment."""

import pytest
from pyspark.errors import PySparkException

from mapseam.functions import geometry as geo
from mapseam.model import SRID
from mapseam.operators import relational, shapes
from tests.tables import EAST, NORTH, geometries, line, path, polygon

SQUARE = "0 0, 10 0, 10 10, 0 10, 0 0"
HOLE = "2 2, 4 2, 4 4, 2 2"
TINY_RING = "5 5, 5.0001 5, 5 5.0001, 5 5"


def test_quantize_rounds_half_to_even_and_keeps_first_z(layer):
    rounded_df = shapes.quantize(layer(line("0.0625 0 1, 0.0621 0 2, 0.1875 0 3")))
    assert geometries(rounded_df) == [line("0.062 0 1, 0.188 0 3")]
    assert geometries(shapes.quantize(rounded_df)) == geometries(rounded_df)


@pytest.mark.parametrize("metres", [0, 300_000, 530_000, 4_200_000])
def test_to_millimetres_rounds_half_to_even_across_coordinate_range(spark, metres):
    ties_df = spark.range(1000 * metres, 1000 * (metres + 2)).selectExpr(
        "id", "(id + 0.5D) / 1000 x"
    )
    assert ties_df.filter(f"{geo.to_millimetres('x')} != id + id % 2").isEmpty()


def test_quantize_drops_collapsed_parts_and_rings(layer):
    inputs = [
        line("0 0, 0.0004 0"),
        line(TINY_RING, "0 0, 1 1"),
        polygon(SQUARE, TINY_RING),
        polygon(TINY_RING),
    ]
    assert [
        g and g["parts"] for g in geometries(shapes.quantize(layer(*inputs, None)))
    ] == [
        [],
        line("0 0, 1 1")["parts"],
        polygon(SQUARE)["parts"],
        [],
        None,
    ]


def test_quantize_does_not_produce_negative_zero(layer):
    (shape,) = geometries(shapes.quantize(layer(line([(-EAST - 0.0004, 0), (0, 0)]))))
    assert str(shape["parts"][0][0][0]["x"]) == "0.0"


def test_drop_z(layer):
    xy_df = shapes.drop_z(layer(polygon(SQUARE, HOLE), None, line()))
    assert geometries(xy_df) == [polygon(SQUARE, HOLE, z=None), None, line()]


def test_boundaries_and_explode_parts(layer):
    rings_df = shapes.boundaries(layer(polygon(SQUARE, HOLE), None))
    assert geometries(rings_df) == [line(SQUARE, HOLE), None]
    parts_df = shapes.explode_parts(rings_df).selectExpr(
        "part AS identificador", "geometria"
    )
    assert geometries(parts_df) == [line(SQUARE), line(HOLE)]


def test_drop_degenerate_ignores_z(layer):
    lines_df = layer(line("1 1 0, 1 1 9"), line(), None, line("1 1, 1 1.0001"))
    assert geometries(shapes.drop_degenerate(lines_df)) == [line("1 1, 1 1.0001")]


@pytest.mark.parametrize(
    "wrong",
    [line(SQUARE, z=None), polygon(SQUARE), {**polygon(SQUARE, z=None), "srid": 4326}],
)
def test_require_geometry_rejects_wrong_type_dimension_or_srid(layer, wrong):
    valid_shapes = [polygon(SQUARE, z=None), None]
    assert (
        geometries(shapes.require_geometry(layer(*valid_shapes), "Polygon"))
        == valid_shapes
    )
    with pytest.raises(PySparkException, match="must be a 2D Polygon in srid 5016"):
        shapes.require_geometry(layer(wrong), "Polygon").collect()


def test_path_midpoints_are_at_half_length(layer):
    lines_df = layer(
        line("0 0, 0 0, 1 0, 1 9"), line("3 3, 3 3"), line("0 0, 2 0, 2 2")
    )
    midpoints = (
        shapes.path_midpoints(shapes.explode_paths(lines_df))
        .orderBy("identificador")
        .collect()
    )
    assert [(row.x - EAST, row.y - NORTH) for row in midpoints] == [
        (1, 4),
        (3, 3),
        (2, 0),
    ]


def test_collect_points_orders_each_multipoint(layer):
    vertices_df = shapes.explode_vertices(layer(line("3 0 1, 1 0 2", "2 0 3, 1 -1 4")))
    parts = [[[vertex]] for vertex in path("1 -1 4, 1 0 2, 2 0 3, 3 0 1")]
    assert geometries(shapes.collect_points(vertices_df, ["identificador"])) == [
        {"kind": "MultiPoint", "srid": SRID, "parts": parts}
    ]


def test_code_filters_use_exact_string_match(spark):
    codes_df = spark.sql("SELECT explode(array('0', ' 0', '6', '06', NULL)) AS code")

    def collect_codes(df):
        return {row.code for row in df.collect()}

    assert collect_codes(relational.filter_ground_level(codes_df, "code")) == {"0"}
    assert collect_codes(
        relational.filter_ground_level(codes_df, "code", keep_unknown=True)
    ) == {"0", None}
    assert collect_codes(relational.exclude_codes(codes_df, "code", ["6", "7"])) == {
        "0",
        " 0",
        "06",
    }
    assert collect_codes(relational.exclude_codes(codes_df, "code", [])) == {
        "0",
        " 0",
        "6",
        "06",
    }


def test_replace_geometry_neither_adds_nor_removes_rows(layer):
    target_df = layer(line(SQUARE), line(SQUARE), line(SQUARE))
    updates_df = layer(None, line(HOLE), None, line(HOLE)).filter("identificador > 0")
    result_df = relational.replace_geometry(target_df, updates_df)
    assert geometries(result_df) == [line(SQUARE), line(HOLE), None]


def test_row_ids_follow_sort_order_across_partitions(spark, many_partitions):
    df = spark.range(5000, numPartitions=7).selectExpr("4999 - id AS value")
    numbered_df = relational.with_row_id(df, ["value"])
    assert len(numbered_df.inputFiles()) > 1
    assert sorted(map(tuple, numbered_df.collect())) == [
        (n + 1, n) for n in range(5000)
    ]
    assert relational.with_row_id(df.filter("value < 0"), ["value"]).count() == 0
