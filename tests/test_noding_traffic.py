"""Tests that noding limits the number and width of shuffled rows."""

from mapseam.operators.noding import node_lines
from tests.tables import line
from tests.traffic import get_shuffle_keys


def test_noding_shuffles_only_by_tile_and_stroke(layer, many_partitions):
    chains = node_lines(layer(line("0 0, 9 0"), line("4 -1, 4 1"))).chains
    assert sorted(get_shuffle_keys(chains)) == [["stroke"], ["tile"]]
    assert chains.count() == 4


def test_chain_arrays_store_only_interior_vertices(layer):
    (chain,) = node_lines(layer(line("9 0, 6 1, 3 2, 0 0"))).chains.collect()
    assert "points" not in chain
    assert chain.bend_x == [300_003_000, 300_006_000]
    assert chain.bend_y == [3_400_002_000, 3_400_001_000]
