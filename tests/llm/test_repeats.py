"""Test suffix arrays against a naive sort, and substring deduplication against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from mapseam.llm.repeats import remove_repeats
from mapseam.llm.reports import suffix_array_dedup
from mapseam.llm.suffix_sort import COVER, PERIOD, sorted_buckets
from tests.llm.corpora import Doc, odd_rows, prose, to_frame


def reference_repeat_removal(texts, length):
    """Yield the byte size, removed spans and remaining bytes of each text, in input order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        yield len(data), spans, bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )


def assert_matches_reference(spark, rows, length, **options):
    distinct = sorted(
        {doc[:2] for doc in rows}, key=lambda doc: (doc[0] is None, doc[0] or 0)
    )
    expected = dict(
        zip(distinct, reference_repeat_removal([text for _, text in distinct], length))
    )
    actual = remove_repeats(to_frame(spark, rows), length, **options).collect()
    assert Counter(
        (key, size, tuple(map(tuple, spans)), bytes(deduped))
        for key, size, spans, deduped in actual
    ) == Counter((doc.doc_id, *expected[doc[:2]]) for doc in rows)


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize(
    "text",
    [
        b"z",
        b"\0" * 300,
        b"abracadabra" * 90 + b"\0\0\0",
        bytes(random.Random(1).choices(b"\0a\xff", k=700)) * 3,
        prose(1, 400).encode() * 2,
    ],
    ids=["one byte", "zeros", "periodic", "three letters", "prose"],
)
def test_concatenated_buckets_equal_suffix_array(text):
    buckets = sorted_buckets(np.frombuffer(text, np.uint8), np.arange(len(text)), 128)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert np.concatenate(list(buckets)).tolist() == expected


def test_edge_case_rows_and_passages_at_length_threshold(spark):
    passage = prose(20, 60)
    rows = [
        Doc(20, passage),
        Doc(21, f"<{passage[10:109]}>"),
        Doc(22, f"<{passage[110:210]}>"),
        Doc(23, passage[:60]),
        Doc(24, passage[60:130]),
        Doc(25, passage[200:300] + passage[:100]),
        Doc(26, "é" * 80),
    ]
    assert_matches_reference(spark, [*odd_rows(), *rows], 100)


@pytest.mark.parametrize("length", [12, 100])
def test_splitting_skewed_anchors_preserves_result(spark, many_partitions, length):
    rng = random.Random(length)
    shared_text = prose(0, 40)

    def sample_fragment():
        start = rng.randrange(len(shared_text))
        noise = "".join(rng.choices("ab", k=rng.randrange(20)))
        return noise + shared_text[start : start + rng.randrange(3 * length)]

    rows = [
        Doc(n, sample_fragment() + sample_fragment() + sample_fragment())
        for n in rng.sample(range(1000), 150)
    ]
    assert_matches_reference(spark, rows, length, anchor_capacity=3 * length)


def test_report_digests_match_reference(spark, corpus_dir, corpus):
    keys = sorted(corpus)
    results = reference_repeat_removal((corpus[key]["text"] for key in keys), 100)
    expected = [
        (
            key,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for key, (size, spans, deduped) in zip(keys, results)
    ]
    assert (
        sorted(map(tuple, suffix_array_dedup(spark, corpus_dir).collect())) == expected
    )


def test_empty_input_produces_no_rows(no_docs):
    assert remove_repeats(no_docs).collect() == []
