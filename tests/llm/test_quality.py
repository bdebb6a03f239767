"""Test text metrics, label model fitting on simulated votes, and quality filtering."""

import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from mapseam.llm.quality import RULES, assess_quality, drop_low_quality, fit_label_model
from mapseam.llm.reports import quality_rules
from tests.llm.corpora import Doc, odd_rows, prose, to_docs, to_frame, split_words

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeats = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def test_edge_case_counts_match_reference(spark):
    repetitive_texts = [
        "a " * 5,
        "a " * 6,
        "a b c d e x a b c d e y",
        "x\n \nx\n \nx\r\nx \n\n",
    ]
    rows = [
        *odd_rows(),
        *(Doc(100 + n, text) for n, text in enumerate(repetitive_texts)),
    ]
    actual = (
        assess_quality(to_frame(spark, rows)).select("doc_id", *BASE_COLUMNS).collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (d.doc_id, *reference_counts(d.text)) for d in rows
    )


def test_predictions_agree_with_held_out_labels(spark, corpus_dir, corpus):
    rows = {row.doc_id: row for row in quality_rules(spark, corpus_dir).collect()}
    assert {key: row[1:7] for key, row in rows.items()} == {
        key: reference_counts(row["text"]) for key, row in corpus.items()
    }
    assert not any(row.kept for row in rows.values() if row.base_failed)
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    for quality, min_recall in ((0, 0.95), (1, 0.99)):
        class_rows = [
            rows[label["doc_id"]] for label in labels if label["quality"] == quality
        ]
        correct = [row.kept == quality for row in class_rows if not row.base_failed]
        assert sum(correct) >= min_recall * len(correct) > 0


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = random.Random(1)
    tpr = (0.9, 0.7, 0.6, 0.8, 0.3)
    fpr = (0.02, 0.1, 0.05, 0.3, 0.01)
    patterns = Counter()
    for _ in range(40_000):
        rates = fpr if rng.random() < 0.7 else tpr
        patterns[
            tuple((rng.random() < 0.8) * (-1 if rng.random() < r else 1) for r in rates)
        ] += 1
    model = fit_label_model(patterns, len(tpr))
    assert [model.good_share, *model.catch, *model.alarm] == pytest.approx(
        [0.7, *tpr, *fpr], abs=0.03
    )


def test_rejection_requires_multiple_negative_votes(spark):
    clean = [Doc(n, prose(n, 60)) for n in range(60)]
    clean += [
        Doc(None, prose(70, 9).replace("\n", " ") + " and no full stop"),
        clean[0],
    ]
    # The phone and card numbers are synthetic test data.
    clean.append(Doc(71, f"{prose(71, 8)} +1 (555) 555-0100 4000000000000002 ko."))
    # Deliberately corrupted synthetic text. One row shares its ID with a clean row.
    corrupted = [Doc(n, prose(n, 60).replace(" ", " | ")) for n in (1, 81, 82)]
    corrupted += [Doc(90, prose(90, 60).upper().replace(" ", "!! ")), Doc(91, None)]
    assert Counter(
        to_docs(drop_low_quality(to_frame(spark, clean + corrupted)))
    ) == Counter(clean)


def test_high_spam_volume_does_not_mask_other_low_quality_text(spark):
    clean = [Doc(n, prose(n, 40)) for n in range(1900)]
    # Deliberately corrupted synthetic text.
    spam = [Doc(n, "BUY!! NOW!! CHEAP!! " * 12) for n in range(2000, 3000)]
    pipe_delimited = [
        Doc(n, prose(n, 40).replace(" ", " | ")) for n in range(3000, 3100)
    ]
    predictions = assess_quality(to_frame(spark, clean + spam + pipe_delimited))
    assert sorted(row.doc_id for row in predictions.filter("kept").collect()) == list(
        range(1900)
    )


def test_quality_filter_handles_empty_input(no_docs):
    assert to_docs(drop_low_quality(no_docs)) == []


def test_terminal_punctuation_check_ignores_trailing_spaces_quotes_and_brackets(spark):
    rows = [
        Doc(n, "Done." + suffix * n)
        for n in (0, 15, 16, 5000)
        for suffix in (" ", '") ')
    ]
    assert {
        row.n_finished_lines for row in assess_quality(to_frame(spark, rows)).collect()
    } == {1}


def test_votes_and_posterior_match_reference(spark, corpus_dir):
    predictions = assess_quality(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    metrics_expr = f"array({', '.join(rule.measure for rule in RULES)}) AS values"
    rows = predictions.selectExpr("*", metrics_expr).collect()
    model = fit_label_model(Counter(tuple(row.votes) for row in rows), len(RULES))

    def satisfies(value, predicate):
        *tokens, bound = predicate.split()
        if "BETWEEN" in tokens:
            return (float(tokens[-2]) <= value <= float(bound)) != ("NOT" in tokens)
        return "<=>"[(value >= float(bound)) + (value > float(bound))] in tokens[0]

    for row in rows:
        for vote, value, (*_, good, bad) in zip(row.votes, row["values"], RULES):
            assert vote == (
                0 if value is None else satisfies(value, good) - satisfies(value, bad)
            )
        joint = [
            prior
            * math.prod(
                {-1: p, 0: 1, 1: 1 - p}[vote] for vote, p in zip(row.votes, rates)
            )
            for prior, rates in zip(model.shares, model.objections.clip(model.alarm))
        ]
        assert row.p_good == pytest.approx(joint[0] / sum(joint))
        assert row.kept == (not row.base_failed and joint[0] >= sum(joint[1:]))
