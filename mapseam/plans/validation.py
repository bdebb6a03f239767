"""Feature-level validation checks to run before layers are snapped or linked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapseam.frames import identifier, aggregate_by, union_all
from mapseam.functions import geometry as geo
from mapseam.functions.planar import Segment
from mapseam.model import ALL_LAYERS, LINE_KINDS, NAMED_LAYERS, SRID, TABLES
from mapseam.operators.contacts import find_self_intersections
from mapseam.operators.containment import points_in_rings
from mapseam.operators.relational import union_layers
from mapseam.operators.shapes import (
    drop_repeated_vertices,
    explode_paths,
    path_segments,
    path_vertices,
)
from mapseam.operators.skew import lookup_join
from mapseam.sources.checks import check_geometries
from mapseam.sources.database import Database
from mapseam.sources.scratch import releasing_scratch, stage

_LINE_LAYERS = [name for name in ALL_LAYERS if TABLES[name].kinds == LINE_KINDS]
_POLYGON_LAYERS = [name for name in ALL_LAYERS if name not in _LINE_LAYERS]
_LAYERS_IN_2D = ("structures",)
_CODE_PREFIX = "valor_"
_CODE_PATTERN = r"\A-?[0-9]\z"
_PART_KEYS = ["identificador", "layer", "part"]
_SEGMENT = Segment.named()
# Adjacent segments always share a vertex, so they only count as intersecting if they overlap.
_SELF_INTERSECTION_CONDITION = (
    "runs_along OR NOT (b_pos = a_pos + 1 OR (a_pos = 0 AND b_pos = a_closing))"
)


def validate_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all seven layers and publish the issues that would break snapping or linking.

    A missing column, an unexpected geometry type or an unexpected SRID fails the job.
    """
    db = Database(spark, data_dir, output_dir)
    layers = db.require("lot_id", *ALL_LAYERS) | db.require("nome", *NAMED_LAYERS)
    check_geometries(layers, SRID)
    db.publish(
        {
            "layer_findings": union_all(
                _find_validation_errors(*item) for item in layers.items()
            )
        }
    )
    return db.read("layer_findings")


def self_intersecting_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find paths that cross, touch or overlap themselves, and count the segment pairs involved."""
    lines = union_layers(Database(spark, data_dir, output_dir).read_all(*_LINE_LAYERS))
    # A path that is strictly monotonic along either axis cannot self-intersect.
    is_monotonic = " OR ".join(
        f"array_distinct(sort_array(path.{axis})) IN (path.{axis}, reverse(path.{axis}))"
        for axis in "xy"
    )
    segments = _numbered_segments(
        drop_repeated_vertices(explode_paths(lines).filter(f"NOT ({is_monotonic})"))
    )
    intersections = find_self_intersections(
        segments, _PART_KEYS, "a_pos < b_pos"
    ).filter(_SELF_INTERSECTION_CONDITION)
    group_keys = ["layer", "identificador", "part"]
    return aggregate_by(
        intersections, group_keys, "int(count(DISTINCT a_pos, b_pos)) AS clashes"
    )


@releasing_scratch
def invalid_polygons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find polygon parts with degenerate or intersecting rings, or with holes outside the shell."""
    layers = Database(spark, data_dir, output_dir).read_all(*_POLYGON_LAYERS)
    differs_from_first_two = " AND ".join(
        f"(v.x != get(path, {i}).x OR v.y != get(path, {i}).y)" for i in (0, 1)
    )
    rings = stage(
        drop_repeated_vertices(explode_paths(union_layers(layers))).selectExpr(
            "*", f"exists(path, v -> {differs_from_first_two}) IS true AS is_proper"
        )
    )
    nondegenerate_rings = rings.filter("is_proper").drop("is_proper")
    pair_condition = "a_ring < b_ring OR (a_ring = b_ring AND a_pos < b_pos)"
    intersections = find_self_intersections(
        _numbered_segments(nondegenerate_rings), _PART_KEYS, pair_condition
    )
    invalid_ring_pairs = aggregate_by(
        intersections.filter(f"a_ring != b_ring OR {_SELF_INTERSECTION_CONDITION}"),
        [*_PART_KEYS, "a_ring", "b_ring"],
        "min(x) < max(x) OR min(y) < max(y) AS several",
    ).filter("a_ring = b_ring OR several")
    problems = {
        "'collapsed_ring'": rings.filter("NOT is_proper"),
        "IF(a_ring = b_ring, 'self_intersection', 'rings_cross')": invalid_ring_pairs,
        "'hole_outside'": _hole_vertices_outside(nondegenerate_rings),
    }
    return union_all(
        df.selectExpr("layer", "identificador", "part", f"{problem_expr} AS problem")
        for problem_expr, df in problems.items()
    ).distinct()


def duplicate_geometries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find duplicate geometries within each layer, ignoring direction, and report the ID to keep.

    Geometries are compared by a SHA-256 digest of their XY coordinates to avoid shuffling them.
    """
    features = union_layers(Database(spark, data_dir, output_dir).read_all(*ALL_LAYERS))
    digests = stage(
        features.filter(geo.has_vertices("geometria")).selectExpr(
            "layer", "identificador", f"{geo.digest('geometria')} AS digest"
        )
    )
    groups = aggregate_by(
        digests,
        ["digest", "layer"],
        "min(identificador) AS keep_id",
        "int(count(*)) AS group_size",
    )
    return (
        lookup_join(digests, groups.filter("group_size > 1"), ["digest", "layer"])
        .filter("identificador != keep_id")
        .drop("digest")
    )


def _find_validation_errors(name: str, layer: DataFrame) -> DataFrame:
    def any_path_matches(predicate: str) -> str:
        return f"exists(flatten(geometria.parts), path -> {predicate})"

    def any_code_matches(predicate: str) -> str:
        code_cols = (
            identifier(column)
            for column in layer.columns
            if column.startswith(_CODE_PREFIX)
        )
        return (
            " OR ".join(f"string({code_col}) {predicate}" for code_col in code_cols)
            or "false"
        )

    has_vertices = geo.has_vertices("geometria")
    checks = {
        "null_geometry": "geometria IS NULL",
        "empty": f"geometria IS NOT NULL AND NOT {has_vertices}",
        "no_z": f"{name not in _LAYERS_IN_2D} AND {has_vertices} AND {geo.height('geometria')} IS NULL",
        "repeated_vertex": any_path_matches(
            f"size({geo.drop_consecutive_duplicates('path')}) < size(path)"
        ),
        "collapsed": any_path_matches(geo.is_degenerate_on_grid("path")),
        "missing_code": any_code_matches("IS NULL"),
        "bad_code": any_code_matches(f"NOT RLIKE r'{_CODE_PATTERN}'"),
    }
    problem_exprs = ", ".join(
        f"IF({predicate}, '{problem}', NULL)" for problem, predicate in checks.items()
    )
    return layer.selectExpr(
        f"'{name}' AS layer",
        "identificador",
        f"explode(array({problem_exprs})) AS problem",
    ).filter("problem IS NOT NULL")


def _numbered_segments(paths: DataFrame) -> DataFrame:
    """Return segments with ``ring``, ``pos`` and the ``closing`` segment index (-1 if open)."""
    closing_expr = f"IF({geo.is_closed('path')}, size(path) - 2, -1) AS closing"
    return path_segments(paths.selectExpr("*", closing_expr)).drop("z1", "z2")


def _hole_vertices_outside(rings: DataFrame) -> DataFrame:
    shells = rings.filter("ring = 0")
    holes = rings.filter("ring > 0")
    hole_vertices = path_vertices(holes.join(shells, _PART_KEYS, "left_semi")).select(
        *_PART_KEYS, "x", "y"
    )
    shell_segments = path_segments(shells.join(holes, _PART_KEYS, "left_semi")).select(
        *_PART_KEYS, *_SEGMENT
    )
    contained_vertices = points_in_rings(
        hole_vertices.distinct(), shell_segments, on=_PART_KEYS
    )
    return hole_vertices.join(contained_vertices, hole_vertices.columns, "left_anti")
