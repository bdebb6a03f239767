"""Test rank-order language profiles against a reference implementation and on held-out documents."""

import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mapseam.llm.language import identify_languages, train_profiles
from mapseam.llm.reports import language_id
from tests.llm.corpora import Doc, odd_rows, to_frame


def rank_ngrams(texts, size):
    counts = Counter()
    for text in texts:
        for word in "".join(
            c if c.isalpha() else " " for c in (text or "").lower()
        ).split():
            padded = f" {word} "
            counts.update(word)
            counts.update(
                padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1)
            )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def nearest(text, profiles, size):
    doc_ngrams = rank_ngrams([text], size)
    if not doc_ngrams:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(ngrams.index(g) - rank) if g in ngrams else size
                for rank, g in enumerate(doc_ngrams)
            ),
            lang,
        )
        for lang, ngrams in profiles.items()
    )
    return lang, round(1 - distance / (size * len(doc_ngrams)), 9)


def test_edge_case_rows_match_reference_implementation(odd_docs):
    profiles = {
        lang: rank_ngrams([doc.text for doc in odd_rows() if doc.lang == lang], 60)
        for lang in ("north", "south")
    }
    predictions = identify_languages(
        odd_docs, train_profiles(odd_docs, size=60)
    ).collect()
    expected = [(doc.doc_id, *nearest(doc.text, profiles, 60)) for doc in odd_rows()]
    assert Counter(
        (doc_id, lang, round(score, 9)) for doc_id, lang, score in predictions
    ) == Counter(expected)


def test_ties_are_broken_alphabetically(spark):
    docs_df = to_frame(
        spark, [Doc(1, "same words", "zulu"), Doc(2, "same words", "alpha")]
    )
    predictions = identify_languages(docs_df, train_profiles(docs_df)).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("alpha", 1.0)}


def test_empty_training_set_predicts_undetermined(odd_docs, no_docs):
    profiles = train_profiles(no_docs)
    assert identify_languages(no_docs, profiles).collect() == []
    assert {row[1:] for row in identify_languages(odd_docs, profiles).collect()} == {
        ("und", 0.0)
    }


def test_held_out_accuracy(spark, corpus_dir, corpus):
    predictions = language_id(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in corpus
    }
    is_correct = [
        row.lang_pred == corpus[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) == pytest.approx(1, abs=0.02)


def test_held_out_labels_do_not_affect_predictions(spark, corpus_dir, corpus, tmp_path):
    predictions = sorted(language_id(spark, corpus_dir).collect())
    relabelled = [
        corpus[row.doc_id] | ({"lang": "other"} if row.held_out else {})
        for row in predictions
    ]
    pq.write_table(pa.Table.from_pylist(relabelled), tmp_path / "documents.parquet")
    assert sorted(language_id(spark, str(tmp_path)).collect()) == predictions
