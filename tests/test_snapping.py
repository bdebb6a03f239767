"""Tests for the snapping rules and the jobs that apply them, including backups."""

import pytest

from mapseam.errors import BackupError, LayerError, SnapConvergenceError
from mapseam.model import EDITABLE_LAYERS
from mapseam.operators.snapping import snap_to_contours, snap_to_points
from mapseam.plans import settling, snapping
from mapseam.plans.crossing_reports import (
    contour_crossing_points,
    missing_shared_vertices,
)
from mapseam.plans.settling import snap_until_stable
from mapseam.sources.database import Database
from tests.faults import SimulatedCrash, list_scratch_folders, stop_before_commit
from tests.scene import SCENE
from tests.tables import (
    EAST,
    NORTH,
    feature,
    geometries,
    line,
    path,
    polygon,
    write_database,
)

TWO_VERTEX_LINE = "0 0 1, 10 0 1"
THREE_VERTEX_LINE = "0 0 1, 5 0 1, 10 0 1"
# Each case is (input path, target points, expected snapped path).
SNAP_CASES = {
    "inserted in order, once": (
        TWO_VERTEX_LINE,
        "7 0 9, 3 0 8, 3 0 8",
        "0 0 1, 3 0 8, 7 0 9, 10 0 1",
    ),
    "in order on a reversed line": (
        "10 0 1, 0 0 1",
        "3 0 8, 7 0 9",
        "10 0 1, 7 0 9, 3 0 8, 0 0 1",
    ),
    "lowest height": (TWO_VERTEX_LINE, "5 0 9, 5 0 7", "0 0 1, 5 0 7, 10 0 1"),
    "vertex moves": (THREE_VERTEX_LINE, "5.005 0 9", "0 0 1, 5.005 0 9, 10 0 1"),
    "height only": (THREE_VERTEX_LINE, "5 0 9", "0 0 1, 5 0 9, 10 0 1"),
    "out of reach": (TWO_VERTEX_LINE, "5 0.0101 9, 99 99 0", TWO_VERTEX_LINE),
    "just in reach": (TWO_VERTEX_LINE, "5 0.009 9", "0 0 1, 5 0.009 9, 10 0 1"),
    "loser is inserted": (
        THREE_VERTEX_LINE,
        "4.996 0 8, 5.003 0 9",
        "0 0 1, 4.996 0 8, 5.003 0 9, 10 0 1",
    ),
    "only the nearest vertex": (
        "4.996 0 1, 5.003 0 1, 9 0 1",
        "5 0 9",
        "4.996 0 1, 5 0 9, 9 0 1",
    ),
    "earliest of equal vertices": (
        "0 0 1, 5 0 1, 5 0 2",
        "5 0 9",
        "0 0 1, 5 0 9, 5 0 2",
    ),
    "earliest of equal segments": (
        "0 0 1, 9 3 1, 0 0 1",
        "3 1 9",
        "0 0 1, 3 1 9, 9 3 1, 0 0 1",
    ),
    "ring stays closed": (
        "0 0 1, 9 0 1, 9 9 1, 0 0 2",
        "0.005 0 9",
        "0.005 0 9, 9 0 1, 9 9 1, 0.005 0 9",
    ),
    "reach is from the moved line": (
        TWO_VERTEX_LINE,
        "0 0.009 8, 1 0.017 9",
        "0 0.009 8, 1 0.017 9, 10 0 1",
    ),
}


def test_snap_to_points_rules(spark, layer):
    lines_df = layer(*(line(coords) for coords, _, _ in SNAP_CASES.values()))
    targets = [
        (n, *v.values())
        for n, case in enumerate(SNAP_CASES.values())
        for v in path(case[1])
    ]
    points_df = spark.createDataFrame(
        targets, "identificador bigint, x double, y double, z double"
    )
    snapped_by_case = dict(
        zip(SNAP_CASES, geometries(snap_to_points(lines_df, points_df)))
    )
    assert snapped_by_case == {
        name: line(expected) for name, (_, _, expected) in SNAP_CASES.items()
    }


def test_snapping_preserves_string_keys_and_extra_columns(layer):
    def with_string_columns(df):
        return df.selectExpr(
            "'a b' AS `odd.name`", "geometria", "'key' AS identificador"
        )

    roads_df = with_string_columns(layer(line("0 0, 8 0", z=None)))
    contours_df = with_string_columns(layer(line("2 -1, 2 1")))
    result = snap_to_contours(roads_df, contours_df)
    assert result.features.dtypes == roads_df.dtypes
    assert geometries(result.features) == [line("0 0, 2 0 5, 8 0", z=None)]
    assert geometries(result.contours) == [line("2 -1, 2 0, 2 1")]
    assert [row[:5] for row in result.points().collect()] == [
        ("key", "key", EAST + 2, NORTH, 5)
    ]


def test_snapping_inserts_all_crossings_into_long_contour(layer):
    zigzag = [(x, 1 if x % 2 else -1) for x in range(20_001)]
    result = snap_to_contours(layer(line("-1 0, 20001 0")), layer(line(zigzag, z=7.0)))
    crossings = [(x + 0.5, 0, 7) for x in range(20_000)]
    assert geometries(result.features) == [line([(-1, 0), *crossings, (20_001, 0)])]
    assert geometries(result.contours) == [line(sorted(zigzag + crossings), z=7.0)]


def test_contour_crossing_points_finds_expected_crossings(spark, scene):
    crossings_by_feature = {}
    for row in contour_crossing_points(spark, scene).collect():
        crossings_by_feature.setdefault((row.layer, row.identificador), set()).add(
            (row.x - EAST, row.y - NORTH)
        )
        assert row.z == 10 * row.cdn_identificador
    assert crossings_by_feature == {
        ("roads", 1): {(20, 0)},
        ("road_edges", 1): {(20, 4)},
        ("road_edges", 2): {(20, -4), (60, -4)},
        ("road_edges", 3): {(60, 4)},
        ("road_edges", 4): {(100, 4)},
        ("road_edges", 5): {(100, -4)},
        ("breaklines", 1): {(20, 22), (20, 26)},
        ("breaklines", 2): {(60, 24)},
        ("breaklines", 3): {(100, 20), (100, 28)},
        ("water_axes", 1): {(20, 33), (60, 35), (100, 37)},
        ("water_areas", 1): {(20, 50), (20, 55), (20, 65), (20, 70), (60, 70)},
    }


def test_job_preserves_rows_columns_and_existing_backups(spark, scene, output):
    scratch_before = list_scratch_folders(spark)
    snapping.snap_roads_to_contours(spark, scene, output)
    assert list_scratch_folders(spark) <= scratch_before
    db = Database(spark, scene, output)
    source_df = db.read_delivered("roads")
    snapped_df = db.read("roads")
    assert db.read("roads_bk").collect() == source_df.collect()
    assert snapped_df.dtypes == source_df.dtypes
    assert set(snapped_df.drop("geometria").collect()) == set(
        source_df.drop("geometria").collect()
    )
    assert geometries(snapped_df) == [
        line("0 0, 20 0 10, 40 0"),
        *geometries(source_df)[1:],
    ]

    with pytest.raises(BackupError, match="contours_bk"):
        snapping.snap_breaklines_to_contours(spark, scene, output)
    assert Database(spark, scene, output).published == db.published
    snapping.snap_breaklines_to_contours(spark, scene, output, replace_backups=True)
    reopened_db = Database(spark, scene, output)
    assert geometries(reopened_db.read("contours_bk")) == geometries(
        db.read("contours")
    )


@pytest.mark.parametrize(
    ("shape", "message"),
    [
        (polygon("0 0, 1 0, 1 1, 0 0"), "kind Polygon"),
        (line("0 0, 1 1", srid=3763), "srid"),
    ],
)
def test_job_writes_nothing_for_invalid_input(spark, tmp_path, output, shape, message):
    data_dir = write_database(
        tmp_path / "data", **{**SCENE, "contours": [feature(1, shape)]}
    )
    with pytest.raises(LayerError, match=message):
        snapping.snap_roads_to_contours(spark, data_dir, output)
    assert not (tmp_path / "output").exists()


def test_interrupted_run_resumes_and_passes_audit(spark, scene, output):
    with stop_before_commit(3), pytest.raises(SimulatedCrash):
        snapping.snap_all_layers(spark, scene, output)
    interrupted_db = Database(spark, scene, output)
    assert {"breaklines", "contours"} == set(interrupted_db.published) & set(
        EDITABLE_LAYERS
    )

    snapping.snap_all_layers(spark, scene, output)
    db = Database(spark, scene, output)
    assert not db.progress
    for committed_table in ("breaklines", "contours_bk"):
        assert db.folders(committed_table) == interrupted_db.folders(committed_table)
    assert geometries(db.read("contours_bk")) == [
        row["geometria"] for row in SCENE["contours"]
    ]
    assert missing_shared_vertices(spark, scene, output).isEmpty()


def test_snap_until_stable_fixes_crossing_created_by_earlier_pass(
    spark, tmp_path, output
):
    # Snapping the breakline's corner to contour 1 makes the line cross the end of contour 2.
    data_dir = write_database(
        tmp_path / "data",
        breaklines=[feature(1, line("0 -10, 0 0.006, 10 0.006"))],
        contours=[
            feature(1, line("-1 0.001, 0.001 0", z=10)),
            feature(2, line("1 0.003, 1 -5", z=15)),
        ],
    )
    report_rows = (
        snap_until_stable(spark, data_dir, output)
        .filter("layer = 'breaklines'")
        .collect()
    )
    assert sorted(
        (row.pass_number, row.moved, row.inserted) for row in report_rows
    ) == [
        (1, 1, 0),
        (2, 0, 1),
        (3, 0, 0),
    ]
    assert not any(row.height_conflicts for row in report_rows)
    assert missing_shared_vertices(spark, data_dir, output).isEmpty()


def test_snap_until_stable_reports_contour_height_conflicts(spark, tmp_path, output):
    data_dir = write_database(
        tmp_path / "data",
        breaklines=[feature(1, line("0 -10, 0 10"))],
        contours=[
            feature(1, line("-5 -5, 5 5", z=10)),
            feature(2, line("-5 5, 5 -5", z=15)),
        ],
    )
    report_df = snap_until_stable(spark, data_dir, output).filter(
        "height_conflicts > 0"
    )
    assert report_df.select("layer", "height_conflicts").collect() == [
        ("breaklines", 1)
    ]
    (conflict,) = Database(spark, data_dir, output).read("height_conflicts").collect()
    assert (conflict.identificador, conflict.cdn_identificador) == (1, 2)


def test_convergence_failure_publishes_no_layers(spark, scene, output, monkeypatch):
    monkeypatch.setattr(settling, "apply_edits", lambda shapes, edits, keys: shapes)
    with pytest.raises(SnapConvergenceError, match="pass 2"):
        snap_until_stable(spark, scene, output)
    assert not set(Database(spark, scene, output).published) & set(EDITABLE_LAYERS)


def test_later_passes_recheck_only_where_lines_moved(spark, tmp_path, output):
    data_dir = write_database(
        tmp_path / "data",
        breaklines=[feature(n, line([(0, 3 * n), (9, 3 * n)])) for n in range(40)]
        + [feature(40, line("0 -9, 4.005 -9, 9 -7"))],
        contours=[feature(1, line([(4, y - 0.5) for y in range(-10, 120)], z=10))],
    )
    report_df = snap_until_stable(spark, data_dir, output).filter(
        "layer = 'breaklines'"
    )
    assert sorted(report_df.select("pass_number", "crossings").collect()) == [
        (1, 41),
        (2, 1),
    ]


def test_audit_detects_crossings_missed_by_snapping_pass(
    spark, tmp_path, output, monkeypatch
):
    data_dir = write_database(
        tmp_path / "data",
        breaklines=[feature(1, line("0 0, 9 0")), feature(2, line("900 -9, 900 9"))],
        contours=[
            feature(n, line("4 -1, 4 1", "899 0, 901 0", z=10.0 * n)) for n in (1, 2)
        ],
    )
    monkeypatch.setattr(
        settling._IterationState, "settle_everywhere", lambda self: None
    )
    report_df = snap_until_stable(spark, data_dir, output)
    assert report_df.selectExpr("sum(inserted)", "sum(height_conflicts)").first() == (
        6,
        2,
    )
