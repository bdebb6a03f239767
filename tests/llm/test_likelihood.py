"""Test lattice likelihoods against exhaustive segmentation and a reference forward algorithm."""

import math
import random
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from mapseam.llm import reports
from mapseam.llm.encoding import resolve_tokenizer_path
from mapseam.llm.lattice import Vocabulary, expected_piece_counts, log_marginals
from mapseam.llm.likelihood import (
    load_language_model,
    save_language_model,
    score_texts,
    train_language_model,
)
from mapseam.llm.ragged import from_binary
from tests.compare import assert_same_rows
from tests.llm.corpora import Doc, odd_rows, prose, to_frame

WORDS = [
    w.encode()
    for w in ("a", "the", "unheard", "aaaaaaaaaa", "漢字é", "😀\x00", "x▁y", "-----")
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(reports.SCORING_VOCABULARY)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(Path(path).read_bytes())


def segmentations(text, pieces):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if text[:end] in pieces:
            yield from (
                (text[:end], *rest) for rest in segmentations(text[end:], pieces)
            )


def reference_forward_score(text, weights):
    """Return the log marginal over all paths through a single lattice for the whole text."""
    log_alpha = [0.0]
    for end in range(1, len(text) + 1):
        starts = (n for n in range(max(end - 48, 0), end) if text[n:end] in weights)
        terms = [log_alpha[n] + weights[text[n:end]] for n in starts]
        log_alpha.append(
            max(terms) + math.log(sum(math.exp(term - max(terms)) for term in terms))
        )
    return log_alpha[-1]


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), b""]


def reference_base_scores(text, counts, total):
    freqs = [counts[token] for token in tokenize_text(text)]
    score = sum(
        math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1))) for count in freqs
    )
    return len(freqs), sum(map(bool, freqs)), score


@pytest.mark.parametrize("lane_bytes", [1, 3, 256])
def test_marginals_and_expected_counts_match_brute_force(vocabulary, lane_bytes):
    prior = dict(zip(vocabulary.pieces, vocabulary.prior))
    piece_counts = Counter()
    marginals = []
    for count, word in enumerate(WORDS, 1):
        probs = {
            seg: math.prod(map(prior.get, seg))
            for seg in segmentations(b" " + word, prior)
        }
        marginals.append(sum(probs.values()))
        for seg, probability in probs.items():
            for piece in seg:
                piece_counts[piece] += count * probability / marginals[-1]
    args = vocabulary, np.log(vocabulary.prior), from_binary(pa.array(WORDS))
    assert log_marginals(*args, lane_bytes) == pytest.approx(
        np.log(marginals), rel=1e-12
    )
    actual = expected_piece_counts(*args, np.arange(1, len(WORDS) + 1), lane_bytes)
    assert np.allclose(
        actual, [piece_counts[p] for p in vocabulary.pieces], rtol=1e-9, atol=0
    )


@pytest.mark.parametrize("common_words", [0, 50, 10**6])
def test_edge_case_scores_match_full_text_reference_for_any_common_word_limit(
    spark, odd_docs, path, vocabulary, common_words
):
    training = odd_rows()[:11]
    model = train_language_model(to_frame(spark, training), path)
    weights = dict(zip(vocabulary.pieces, model.weights))
    assert np.exp(model.weights).sum() == pytest.approx(1)
    counts = Counter(token for doc in training for token in tokenize_text(doc.text))

    def score(text):
        normalised = b"".join(b" " + word for word in tokenize_text(text)[:-1])
        return (reference_forward_score(normalised, weights) + weights[b""]) / math.log(
            10
        )

    expected = [
        (
            doc.doc_id,
            *reference_base_scores(doc.text, counts, counts.total()),
            float(score(doc.text)),
        )
        for doc in odd_rows()
    ]
    assert_same_rows(score_texts(odd_docs, model, common_words).collect(), expected)


def test_training_on_empty_input_keeps_prior_weights(spark, no_docs, path, vocabulary):
    model = train_language_model(no_docs, path)
    assert model.weights == pytest.approx(np.log(vocabulary.prior))
    assert score_texts(no_docs, model).isEmpty()
    (row,) = score_texts(to_frame(spark, [Doc(1, "new")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (2, 0, pytest.approx(0))


def test_resuming_from_saved_model_matches_full_training(spark, odd_docs, path, output):
    with pytest.raises(ValueError, match="no whole language model"):
        load_language_model(spark, output, path)
    initial = train_language_model(to_frame(spark, odd_rows()[:8]), path, 1)
    save_language_model(initial, output)
    with pytest.raises(ValueError, match="another vocabulary"):
        load_language_model(
            spark, output, resolve_tokenizer_path(reports.PACKING_TOKENIZER)
        )
    loaded = load_language_model(spark, output, path)
    assert (loaded.weights.tolist(), *loaded[3:]) == (
        initial.weights.tolist(),
        *initial[3:],
    )
    resumed = train_language_model(
        to_frame(spark, odd_rows()[8:]), path, 1, earlier=loaded
    )
    from_scratch = train_language_model(odd_docs, path, 1)
    counts = Counter(token for doc in odd_rows() for token in tokenize_text(doc.text))
    assert dict(resumed.counts.collect()) == counts
    assert resumed[3:] == from_scratch[3:]
    assert np.allclose(resumed.weights, from_scratch.weights, rtol=1e-9)


def test_score_stays_linear_in_length_for_multi_megabyte_word(spark, no_docs, path):
    docs = to_frame(spark, [Doc(n, "ab" * n) for n in (1000, 2000, 1_100_000)])
    model = train_language_model(no_docs, path, passes=0)
    short, longer, huge = (
        row.score for row in sorted(score_texts(docs, model).collect())
    )
    assert huge == pytest.approx(short + (longer - short) * 1099, rel=1e-9)


def test_each_pass_improves_held_out_likelihood_and_noise_scores_low(spark, path):
    training = to_frame(spark, [Doc(n, prose(n, 300)) for n in range(60)])
    held_out = prose(99, 300)
    noise = "".join(random.Random(1).sample(held_out, len(held_out)))
    docs = to_frame(spark, [Doc(0, held_out), Doc(1, noise)])
    scores = [
        sorted(
            score_texts(docs, train_language_model(training, path, passes)).collect()
        )
        for passes in range(3)
    ]
    assert scores[0][0].score < scores[1][0].score < scores[2][0].score
    assert scores[2][1].score < 1.5 * scores[2][0].score


def test_report_excludes_held_out_documents_from_training(
    spark, corpus_dir, corpus, path, vocabulary
):
    held_out = {key: zlib.crc32(str(key).encode()) % 10 == 0 for key in corpus}
    training = [
        Doc(key, row["text"]) for key, row in corpus.items() if not held_out[key]
    ]
    counts = Counter(token for doc in training for token in tokenize_text(doc.text))
    total = counts.total()
    model = train_language_model(to_frame(spark, training), path)
    weights = dict(zip(vocabulary.pieces, model.weights.tolist()))

    @cache
    def score_token(token):
        return (
            reference_forward_score(b" " + token, weights) if token else weights[b""]
        ) / math.log(10)

    expected = []
    for key, row in corpus.items():
        n_tokens, n_known, base_score = reference_base_scores(
            row["text"], counts, total
        )
        score = sum(map(score_token, tokenize_text(row["text"])))
        expected.append(
            (key, held_out[key], n_tokens, n_known, total, base_score, score)
        )
    assert_same_rows(reports.lattice_scores(spark, corpus_dir).collect(), expected)
