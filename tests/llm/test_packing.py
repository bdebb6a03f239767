"""Test cut points against an exhaustive search, and packed sequences against source documents."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from mapseam.llm.encoding import resolve_tokenizer_path
from mapseam.llm.packing import find_optimal_cuts, pack_sequences
from mapseam.llm.reports import PACKING_TOKENIZER, sequence_packing
from tests.llm.corpora import Doc, odd_rows, prose, to_frame


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


def concatenate_pieces(pieces, length):
    """Return the pieces in order, asserting they fill each sequence contiguously from offset 0."""
    ordered = sorted(pieces, key=lambda row: (row.sequence_id, row.offset))
    offsets = Counter()
    for row in ordered:
        assert (
            row.offset == offsets[row.sequence_id] < row.offset + row.length <= length
        )
        offsets[row.sequence_id] += row.length
    return ordered


@pytest.mark.parametrize("seed", range(20))
def test_optimal_cuts_minimise_cost(seed):
    rng = random.Random(seed)
    positions = list(accumulate((rng.randint(1, 12) for _ in range(60)), initial=0))
    penalty = {pos: rng.choice([0, 3, 25]) for pos in positions}
    min_cost = {0: 0}
    for pos in positions[1:]:
        candidates = (
            cost + 30 - (pos - cut) for cut, cost in min_cost.items() if pos - cut <= 30
        )
        min_cost[pos] = min(candidates) + penalty[pos]
    cuts = find_optimal_cuts(positions, list(penalty.values()), 30)
    assert (cuts[0], cuts[-1]) == (0, positions[-1])
    costs = (
        30 - (b - a) + penalty[b] if b - a <= 30 else math.inf
        for a, b in pairwise(cuts)
    )
    assert sum(costs) == min_cost[positions[-1]]


def test_edge_case_rows_round_trip_in_order(odd_docs, path, tokenizer):
    first, second = (
        concatenate_pieces(
            pack_sequences(docs, path, 1, 128, shard_bytes=900).collect(), 128
        )
        for docs in (odd_docs, odd_docs.repartition(5))
    )
    assert first == second
    documents = []
    for row in first:
        if row.start == 0:
            documents.append([row.doc_id, row.doc_tokens])
        assert row.start == len(documents[-1]) - 2
        documents[-1] += np.frombuffer(row.ids, "<u4").tolist()
    encoded = [
        tokenizer.encode(doc.text or "", add_special_tokens=False).ids
        for doc in odd_rows()
    ]
    expected = [
        (doc.doc_id, len(ids) + 1, *ids, 1) for doc, ids in zip(odd_rows(), encoded)
    ]
    assert Counter(map(tuple, documents)) == Counter(expected)
    keys = [document[0] for document in documents]
    assert keys == sorted(keys, key=lambda key: (key is None, key))


def test_hash_order_shuffles_duplicates_deterministically(spark, path):
    docs = to_frame(spark, [Doc(n, prose(n, 12)) for n in range(60) for _ in range(3)])
    packed = (
        pack_sequences(df, path, 1, 128, order_by=None, shard_bytes=4000)
        for df in (docs, docs.repartition(5))
    )
    first, second = (concatenate_pieces(pieces.collect(), 128) for pieces in packed)
    assert first == second
    keys = [row.doc_id for row in first if row.start == 0]
    assert Counter(keys) == dict.fromkeys(range(60), 3)
    assert sum(a == b for a, b in pairwise(keys)) < 10


def test_short_sentences_are_never_split(spark, path, tokenizer):
    rows = [
        Doc(n, " ".join(prose(40 * n + k, 4) for k in range(40))) for n in range(10)
    ]
    for row in pack_sequences(to_frame(spark, rows), path, 1, 256).collect():
        last_token = int.from_bytes(row.ids[-4:], "little")
        assert (
            row.start + row.length == row.doc_tokens
            or tokenizer.decode([last_token]) == "."
        )


def test_report_covers_all_tokens_with_little_padding(
    spark, corpus_dir, corpus, tokenizer
):
    pieces = concatenate_pieces(sequence_packing(spark, corpus_dir).collect(), 2048)
    by_document = defaultdict(list)
    for row in pieces:
        by_document[row.doc_id].append(row)
    assert list(by_document) == sorted(corpus)
    for key, rows in by_document.items():
        encoding = tokenizer.encode(corpus[key]["text"], add_special_tokens=False)
        ids = np.array([*encoding.ids, 1], "<u4")
        assert [*(row.start for row in rows), len(ids)] == [
            0,
            *accumulate(r.length for r in rows),
        ]
        for row in rows:
            assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length])
    capacity = 2048 * len({row.sequence_id for row in pieces})
    assert sum(row.length for row in pieces) > 0.98 * capacity


def test_empty_input_produces_no_sequences(no_docs, path):
    assert pack_sequences(no_docs, path, 1).collect() == []


def test_each_run_or_shard_adds_at_most_one_sequence(spark, path):
    rows = [Doc(n, prose(n, 30)) for n in range(120)]

    def get_sequence_ids(**options):
        pieces = pack_sequences(
            to_frame(spark, rows), path, 1, 512, **options
        ).collect()
        first_pieces = (
            row for row in concatenate_pieces(pieces, 512) if row.start == 0
        )
        assert [row.doc_id for row in first_pieces] == list(range(120))
        return {row.sequence_id for row in pieces}

    baseline = len(get_sequence_ids())
    run_bytes = sum(len(doc.text) + 16 for doc in rows) // 5 + 1
    assert baseline < len(get_sequence_ids(run_bytes=run_bytes)) < baseline + 5
    sharded_ids = get_sequence_ids(shard_bytes=1, max_shards=3)
    assert {sequence_id >> 32 for sequence_id in sharded_ids} == {0, 1, 2}
    assert baseline <= len(sharded_ids) < baseline + 3
