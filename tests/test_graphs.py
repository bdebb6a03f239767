"""Tests for components, routing and line merging; low limits force every distributed step."""

import random
from itertools import pairwise

from mapseam.operators import graphs
from mapseam.operators.graphs import connected_components, nearest_sinks
from mapseam.operators.sewing import merge_connected_paths
from mapseam.operators.shapes import explode_paths
from mapseam.plans.contours import fill_contour_heights
from mapseam.sources.scratch import stage
from tests.bruteforce import plane
from tests.compare import assert_same_rows
from tests.tables import EAST, NORTH, feature, line, write_database


def test_connected_components_of_chain_star_and_random_edges(spark, many_partitions):
    rng = random.Random(1)
    edges = [*pairwise(range(400)), *((500, n) for n in range(501, 800)), (900, 900)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(120)
    ]
    labels = connected_components(
        spark.createDataFrame(edges, "a int, b int"), chunk_rows=40
    )
    actual = {}
    for node, component in labels.collect():
        actual.setdefault(component, []).append(node)
    assert all(label in members for label, members in actual.items())
    expected = plane.components({node for edge in edges for node in edge}, edges)
    assert sorted(map(sorted, actual.values())) == sorted(
        sorted(c) for c in expected if len(c) > 1
    )


def test_nearest_sinks_with_long_chain_branches_and_cycles(spark, many_partitions):
    node_ids = random.Random(2).sample(range(1000), 60)
    edges = [(b, a, 1) for a, b in pairwise(node_ids)]
    edges += [
        (2000, node_ids[5], 1),
        (2000, 2001, 6),
        (2002, 2000, 1),
        (2002, node_ids[59], 1),
    ]
    edges += [(3000, 3001, 1), (3001, 3002, 1), (3002, 3000, 1), (3003, 3003, 1)]
    routes = nearest_sinks(
        spark.createDataFrame(edges, "node bigint, via bigint, hops int"),
        spark.createDataFrame(
            [(node_ids[0], "sea"), (2001, "lake")], "node bigint, value string"
        ),
        chunk_rows=8,
    )
    expected = [(node_id, hops, "sea") for hops, node_id in enumerate(node_ids)]
    expected += [(2001, 0, "lake"), (2000, 6, "lake"), (2002, 7, "lake")]
    assert_same_rows(routes.collect(), expected)


def test_heights_propagate_through_long_chain_of_2d_contours(spark, tmp_path):
    heights = {0: 10.0, 300: 15.0}
    pieces = [
        feature(n, line([(n, 0), (n + 1, 0)], z=heights.get(n))) for n in range(301)
    ]
    filled = fill_contour_heights(spark, write_database(tmp_path, contours=pieces))
    expected = [
        (n, min(n, 300 - n), 10.0 if n <= 150 else 15.0, n == 150)
        for n in range(1, 300)
    ]
    assert_same_rows(filled.collect(), expected)


def test_merged_paths_preserve_vertex_order(layer):
    rng = random.Random(4)
    chain = [(n, n * n % 7) for n in range(41)]
    ring = [(100, 0), (105, 0), (110, 0), (110, 5), (110, 10), (105, 5), (100, 0)]
    pieces = [
        coords[n : n + 3]
        for coords in (chain, ring)
        for n in range(0, len(coords) - 1, 2)
    ]
    rng.shuffle(pieces)
    paths = explode_paths(
        layer(*(line(piece[:: rng.choice([1, -1])]) for piece in pieces))
    )
    merged = {
        row.piece_count: [(v.x - EAST, v.y - NORTH) for v in row.path]
        for row in merge_connected_paths(paths).collect()
    }
    assert merged.keys() == {20, 3}
    assert merged[20] in (chain, chain[::-1])
    assert merged[3][0] == merged[3][-1]
    assert sorted(map(sorted, pairwise(merged[3]))) == sorted(
        map(sorted, pairwise(ring))
    )


def test_nearest_sinks_never_broadcasts_the_graph(spark, monkeypatch):
    plans = []

    def stage_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df)

    monkeypatch.setattr(graphs, "stage", stage_spy)
    edges = spark.range(1, 20).selectExpr("id AS node", "id - 1 AS via", "1 AS hops")
    routes = nearest_sinks(
        edges, spark.sql("SELECT 0L AS node, 7 AS value"), chunk_rows=8
    )
    assert_same_rows(routes.collect(), [(n, n, 7) for n in range(20)])
    assert len(plans) > 1 and "Broadcast" not in "".join(plans)
