"""Test SimHash fingerprints and clusters against all-pairs comparison, and verify mask coverage."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from mapseam.llm import simhash
from mapseam.llm.reports import simhash_dedup
from tests.bruteforce.plane import components
from tests.llm.corpora import odd_rows, to_docs


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_fingerprints(fingerprints):
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= 3
    ]
    return {
        node: min(group)
        for group in components(set(fingerprints), edges)
        for node in group
    }


def reference_groups(rows):
    fingerprints = [(key, fingerprint(text)) for key, text in rows]
    cluster_ids = cluster_fingerprints([bits for _, bits in fingerprints])
    min_doc_ids = {}
    for key, bits in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(cluster_ids[bits], key)
    return [
        (key, bits, min_doc_ids.get(cluster_ids[bits])) for key, bits in fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    masks = simhash.covering_masks(2**64 - 1, radius)
    for positions in combinations(range(64), radius):
        flipped = sum(1 << pos for pos in positions)
        assert any(not mask & flipped for mask in masks)
    assert min(mask.bit_count() for mask in masks) >= 32


def test_report_matches_all_pairs_reference(spark, corpus_dir, corpus):
    groups = reference_groups([(key, row["text"]) for key, row in corpus.items()])
    expected = [
        (key, f"{bits:016x}", component_id) for key, bits, component_id in groups
    ]
    assert sorted(map(tuple, simhash_dedup(spark, corpus_dir).collect())) == sorted(
        expected
    )


def test_splitting_skewed_buckets_preserves_connected_components(
    spark, many_partitions
):
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    flips = (rng.sample(range(30), rng.randint(4, 5)) for _ in range(900))
    fingerprints = {centre ^ sum(1 << bit for bit in flipped) for flipped in flips}
    df = spark.createDataFrame([(bits,) for bits in fingerprints], "fingerprint long")
    edges = [
        tuple(row) for row in simhash.find_fingerprint_edges(df, capacity=8).collect()
    ]
    actual = {
        node: min(group) for group in components(fingerprints, edges) for node in group
    }
    assert actual == cluster_fingerprints(fingerprints)
    assert 1 < len(set(actual.values())) < len(fingerprints)


def test_edge_case_rows_deduplicate_to_one_per_group(odd_docs):
    expected = reference_groups([doc[:2] for doc in odd_rows()])
    groups = simhash.near_duplicate_groups(odd_docs).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert Counter(actual) == Counter(expected)
    deduplicated = to_docs(simhash.drop_near_duplicates(odd_docs))
    assert set(deduplicated) <= set(odd_rows())
    assert Counter(
        (doc.doc_id, fingerprint(doc.text)) for doc in deduplicated
    ) == Counter({(component_id, bits) for _, bits, component_id in expected})


def test_empty_input_produces_no_rows(no_docs):
    assert to_docs(simhash.drop_near_duplicates(no_docs)) == []
