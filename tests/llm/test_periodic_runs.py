"""Test periodic run detection against a brute-force self-comparison at every lag."""

import random
from collections import Counter

import numpy as np
import pytest

from mapseam.llm import periodic_runs
from mapseam.llm.periodic_runs import (
    collapse_periodic_runs,
    find_periodic_runs,
    maximal_runs,
)
from mapseam.llm.reports import summarise_runs
from tests.llm.corpora import Doc, odd_rows, to_docs, to_frame, split_words


def reference_runs(words, min_words=12):
    """Return ``(start, length, period)`` for every run, sorted by start and period."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        matches = np.r_[False, symbols[period:] == symbols[:-period], False]
        if matches.sum() >= period:
            for start, stop in (
                np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2).tolist()
            ):
                if stop + period - start >= max(min_words, 2 * period):
                    periods.setdefault((start, stop + period - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def remove_run_words(words, runs):
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return [word for n, word in enumerate(words) if n not in dropped]


def detect_runs(symbols, min_words=12):
    runs = maximal_runs(np.array(symbols, np.int64), min_words)
    return [(start, end - start, period) for start, end, period in runs.T.tolist()]


def generate_nested_repeats(rng, depth):
    """Generate nested repeats over a small alphabet, with random truncation and noise."""
    if not depth:
        return [rng.randrange(3) for _ in range(rng.randint(1, 3))]
    symbols = []
    for _ in range(rng.randint(1, 3)):
        unit = generate_nested_repeats(rng, rng.randrange(depth))
        repetitions = rng.uniform(1, 40 if len(unit) < 4 else 3.2)
        symbols += (unit * 41)[: int(len(unit) * repetitions)] + [3] * (
            rng.random() < 0.2
        )
    return symbols[:1500]


def fibonacci_word(length):
    a, b = [0], [0, 1]
    while len(b) < length:
        a, b = b, b + a
    return b[:length]


@pytest.mark.parametrize("min_words", [2, 12])
def test_detects_all_nested_and_overlapping_runs(min_words):
    for seed in range(150):
        symbols = generate_nested_repeats(random.Random(seed), 4)
        assert detect_runs(symbols, min_words) == reference_runs(
            symbols, min_words
        ), seed


@pytest.mark.parametrize(
    "symbols",
    [
        [],
        [0] * 11,
        [0] * 700,
        fibonacci_word(2000),
        [n.bit_count() % 2 for n in range(2048)],
        ([0, 1] * 150 + [0]) * 2,
        ([0] * 200 + [1]) * 2,
    ],
    ids=[
        "empty",
        "too short",
        "one word",
        "fibonacci",
        "thue-morse",
        "pyramid",
        "two blocks",
    ],
)
def test_highly_repetitive_sequences(symbols):
    assert detect_runs(symbols) == reference_runs(symbols)


def test_run_requires_two_full_periods():
    for period in [*range(6, 140), 255, 256, 257, 1023, 1024]:
        tandem_repeat = [-1, *range(period), *range(period), -2]
        assert detect_runs(tandem_repeat) == [(1, 2 * period, period)]
        assert detect_runs(tandem_repeat[:-2]) == []


@pytest.mark.parametrize(
    "make", [lambda n: [0] * n, lambda n: ([0, 1] * (n // 4) + [0]) * 2]
)
def test_seed_count_stays_linear_on_repetitive_text(monkeypatch, make):
    seed_counts = []
    original_extended = periodic_runs._extended

    def spy_extended(levels, left, right):
        seed_counts.append(len(left))
        return original_extended(levels, left, right)

    monkeypatch.setattr(periodic_runs, "_extended", spy_extended)
    detect_runs(make(200_000))
    assert sum(seed_counts) < 5 * 200_000


def test_edge_case_runs_match_reference(odd_docs, no_docs):
    def build_expected_row(doc):
        words = split_words(doc.text)
        runs = reference_runs(words)
        return doc.doc_id, len(words), tuple(runs), tuple(remove_run_words(words, runs))

    actual = (
        (row.doc_id, row.n_words, tuple(row.runs), tuple(split_words(row.collapsed)))
        for row in find_periodic_runs(odd_docs).collect()
    )
    assert Counter(actual) == Counter(map(build_expected_row, odd_rows()))
    assert summarise_runs(no_docs).isEmpty()


def test_collapse_preserves_whitespace_and_runs_do_not_span_documents(spark):
    unit = "é b c d e f"
    docs = [
        Doc(1, unit),
        Doc(2, unit),
        Doc(3, "\tSo:\n" + "ha  ho\n" * 7 + "end \n"),
        Doc(4, None),
    ]
    actual = find_periodic_runs(to_frame(spark, docs).coalesce(1))
    assert sorted(actual.select("doc_id", "n_dropped", "collapsed").collect()) == [
        (1, 0, unit),
        (2, 0, unit),
        (3, 12, "\tSo:\nha  ho\nend \n"),
        (4, 0, ""),
    ]


def test_collapse_preserves_document_columns(spark, no_docs):
    periodic = Doc(20, "So:\n" + "ha  hé\n" * 7 + "end")
    actual = to_docs(
        collapse_periodic_runs(to_frame(spark, [*odd_rows(), periodic, periodic]))
    )
    assert Counter(actual) == Counter([*odd_rows(), *[Doc(20, "So:\nha  hé\nend")] * 2])
    assert collapse_periodic_runs(no_docs).isEmpty()


def test_detects_run_larger_than_batch(spark):
    unit = " ".join(f"w{n}" for n in range(150_000))
    (row,) = find_periodic_runs(
        to_frame(spark, [Doc(1, f"x {unit} {unit} {unit} y")])
    ).collect()
    assert (row.runs, row.collapsed == f"x {unit} y") == ([(1, 450_000, 150_000)], True)


def test_report_picks_first_run_on_length_tie(spark):
    report = summarise_runs(
        to_frame(spark, [Doc(1, "x " + "a b c " * 5 + "d " * 15), Doc(2, "")])
    )
    actual = report.select(
        "doc_id", "n_runs", "start", "length", "period", "exponent_milli"
    )
    assert sorted(actual.collect()) == [
        (1, 2, 1, 15, 3, 5000),
        (2, 0, None, None, None, None),
    ]
