"""Tests that results stay exact with a very low skew threshold and on heavily skewed data."""

from unittest.mock import patch

import pytest

from mapseam.catalogue import discover_jobs
from mapseam.operators import proximity, skew
from mapseam.plain_sql import build_sql_statements
from mapseam.plans import crossing_reports, heights
from mapseam.plans.stored_links import stored_link_integrity
from tests.compare import get_brute_force_function
from tests.tables import feature, line, road, write_database

JOBS = discover_jobs()
# Jobs that perform no spatial join.
WITHOUT_SPATIAL_JOIN = build_sql_statements().keys() - {
    "contour_end_gaps",
    "structure_road_box_pairs",
} | {
    "fill_contour_heights",
    "flatten_connectors",
    "import_connectors_geojson",
    "import_connectors_wkt",
    "merge_contour_pieces",
    "road_network_components",
    "self_intersecting_lines",
    "stream_edit_quarantine",
    "validate_layers",
    "water_axis_outlets",
}
SPATIAL_JOBS = sorted(
    name
    for name in JOBS.keys() - WITHOUT_SPATIAL_JOIN
    if get_brute_force_function(name) or name in build_sql_statements()
)


def test_finds_all_skewed_keys(spark, crowded):
    keys = spark.range(1_250_000).selectExpr("id DIV 5 AS key")
    assert skew.find_skewed_keys([keys], ["key"]).count() == 250_000


def test_crossings_of_duplicate_geometries_scale_linearly(spark, tmp_path):
    ids = range(20_000)
    data_dir = write_database(
        tmp_path,
        roads=[road(n, line("0 0, 10 0")) for n in ids],
        contours=[feature(n, line("4 -1, 4 1")) for n in ids],
    )
    counts_by_length = (
        heights.split_roads_at_contours(spark, data_dir).groupBy("length").count()
    )
    assert dict(counts_by_length.collect()) == {4: len(ids), 6: len(ids)}
    for report in (
        crossing_reports.snap_tolerance_sweep,
        crossing_reports.lot_quality_scorecard,
    ):
        assert (
            report(spark, data_dir).filter("layer = 'roads'").first().crossings
            == len(ids) ** 2
        )


def test_links_of_skewed_road_are_checked_across_partitions(
    spark, tmp_path, many_partitions
):
    edge_ids = range(9000)
    data_dir = write_database(
        tmp_path,
        roads=[road(1, line([(10 * n, n % 2) for n in range(901)]))],
        road_edges=[
            feature(n, line([(n, -10 - 30 * (n % 20 == 0)), (n, -50)]))
            for n in edge_ids
        ],
        road_links=[
            {"id": n, "seg_via_rodov_id": 1, "via_rodov_limite_id": n} for n in edge_ids
        ],
    )
    partition_counts = []

    def balanced_join_spy(*args, **kwargs):
        joined = skew.balanced_join(*args, **kwargs)
        partition_counts.append(
            joined.selectExpr("spark_partition_id()").distinct().count()
        )
        return joined

    with patch.object(proximity, "balanced_join", balanced_join_spy):
        violations = stored_link_integrity(spark, data_dir).collect()
    assert sorted(map(tuple, violations)) == [(n, "far", 40) for n in edge_ids[::20]]
    assert partition_counts[0] > 1
