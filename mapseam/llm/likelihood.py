"""Score text likelihood under a subword unigram language model (Kudo, 2018).

A text is modeled as its lowercased, space-prefixed words followed by an end marker. Its
probability is the sum over all segmentations into pieces. No piece spans two words, so that sum
factorizes into per-word sums. The vocabulary is fixed. Its scores initialize the weights, which
are then fitted to the training word counts by expectation-maximization (EM).

A smoothed word-level model built from the same counts provides a baseline score.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from functools import partial
from hashlib import sha256
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from mapseam.frames import aggregate_by
from mapseam.llm.documents import select_texts
from mapseam.llm.encoding import make_cached_loader
from mapseam.llm.lattice import Vocabulary, expected_piece_counts, log_marginals
from mapseam.llm.ragged import Batches, from_binary, offsets_of, rebatch_by_text_size
from mapseam.llm.words import lower_case, split_words
from mapseam.sources import files
from mapseam.sources.scratch import stage

SMOOTHING = 0.1
# Maximum number and byte length of the frequent words whose counts are broadcast.
COMMON_WORDS, _COMMON_BYTES = 1 << 18, 64
_WORD_COUNTS_SCHEMA = "word binary, count long"
_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, score double, known long, log_counts double,"
    " rare array<binary>, repeats array<long>"
)


class LanguageModel(NamedTuple):
    """A fitted model, as returned by ``train_language_model``."""

    vocabulary_path: str
    # The natural log-probability of each piece of the vocabulary.
    weights: np.ndarray
    # ``word, count`` for every training word, as bytes. The empty word is the end marker.
    counts: DataFrame
    # Total training tokens, and a histogram of distinct tokens by the bit length of their count.
    tokens: int
    spectrum: dict[int, int]


def train_language_model(
    docs: DataFrame,
    vocabulary_path: str,
    passes: int = 2,
    earlier: LanguageModel | None = None,
) -> LanguageModel:
    """Count the words in ``docs`` and fit the weights of a SentencePiece vocabulary to them.

    With zero ``passes`` or empty input, the weights are the vocabulary's prior. Each EM pass adds
    the prior as pseudocounts averaging one per piece, so no piece gets zero probability. A null
    or empty text contributes only the end marker, texts are never truncated, and duplicate rows
    are counted each time. Ids and other columns are ignored. Word counts are pre-aggregated per
    batch before the shuffle, and only one value per piece is collected to the driver.

    Passing an ``earlier`` model merges its counts, which is equivalent to training on both corpora.
    """
    partial_counts_df = (
        select_texts(docs).select("text").mapInArrow(_count_words, _WORD_COUNTS_SCHEMA)
    )
    partial_counts_df = (
        partial_counts_df.unionByName(earlier.counts) if earlier else partial_counts_df
    )
    counts_df = stage(aggregate_by(partial_counts_df, ["word"], "sum(count) AS count"))
    buckets = counts_df.selectExpr("length(bin(count)) AS digits", "count")
    buckets = aggregate_by(
        buckets, ["digits"], "count(*) AS words", "sum(count) AS tokens"
    ).collect()
    vocabulary = make_cached_loader(docs.sparkSession, Vocabulary, vocabulary_path)
    prior = vocabulary().prior
    weights = np.log(prior)
    for _ in range(passes):
        e_step = partial(
            _compute_expected_counts, vocabulary=vocabulary, weights=weights
        )
        task_counts_df = counts_df.toDF("text", "count").mapInArrow(
            e_step, "piece long, uses double"
        )
        expected_counts = aggregate_by(
            task_counts_df, ["piece"], "sum(uses) AS uses"
        ).toArrow()
        piece_counts = prior * len(prior)
        piece_counts[expected_counts["piece"].to_numpy()] += expected_counts[
            "uses"
        ].to_numpy()
        weights = np.log(piece_counts / piece_counts.sum())
    spectrum = {row.digits: row.words for row in buckets}
    n_tokens = sum(row.tokens for row in buckets)
    return LanguageModel(vocabulary_path, weights, counts_df, n_tokens, spectrum)


def score_texts(
    docs: DataFrame, model: LanguageModel, max_broadcast_words: int = COMMON_WORDS
) -> DataFrame:
    """Score each row's full text and return ``doc_id, n_tokens, n_known, base_score, score``.

    ``score`` is the log10 probability over all segmentations, and ``base_score`` is the log10
    probability under the word-level baseline. Tokens are the words plus the end marker, and
    ``n_known`` counts those seen in training. A null or empty text has only the end marker.
    Duplicate rows and rows with null ids are each scored, other columns are ignored, and empty
    input returns no rows.

    Counts for up to ``max_broadcast_words`` frequent words are broadcast, which keeps hot training
    words from skewing the join that looks up the rest. The limit does not affect the results.
    """
    spark = docs.sparkSession
    scorer = partial(
        _score_batches,
        vocabulary=make_cached_loader(spark, Vocabulary, model.vocabulary_path),
        weights=model.weights,
        common=spark.sparkContext.broadcast(
            _collect_frequent_words(model, max_broadcast_words)
        ),
    )
    partial_scores_df = select_texts(docs).mapInArrow(scorer, _PARTIAL_SCORES_SCHEMA)
    partial_scores_df = stage(
        partial_scores_df.selectExpr("monotonically_increasing_id() AS serial", "*")
    )
    rare_words_df = partial_scores_df.selectExpr(
        "serial", "inline(arrays_zip(rare, repeats)) AS (word, repeats)"
    )
    # The partial scores treat rare words as unseen, so correct them using the actual counts.
    correction_expr = f"sum(repeats * log10(1 + count / {SMOOTHING}D)) AS gain"
    corrections_df = aggregate_by(
        rare_words_df.join(model.counts.hint("merge"), "word"),
        ["serial"],
        "sum(repeats) AS more",
        correction_expr,
    )
    smoothed_total = model.tokens + SMOOTHING * (sum(model.spectrum.values()) + 1)
    return partial_scores_df.join(
        corrections_df.hint("merge"), "serial", "left"
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "known + coalesce(more, 0) AS n_known",
        f"log_counts + coalesce(gain, 0) - n_tokens * {math.log10(smoothed_total)!r}D AS base_score",
        "score",
    )


def save_language_model(model: LanguageModel, folder: str) -> None:
    """Save a model to a folder that does not already contain one.

    The metadata file is written last, so an interrupted save cannot be loaded as a model.
    """
    model.counts.write.parquet(f"{folder}/counts")
    metadata = {
        "vocabulary_sha256": _file_sha256(model.vocabulary_path),
        "tokens": model.tokens,
        "spectrum": sorted(model.spectrum.items()),
        "weights": model.weights.tolist(),
    }
    files.create_text(
        model.counts.sparkSession, f"{folder}/model.json", json.dumps(metadata)
    )


def load_language_model(
    spark: SparkSession, folder: str, vocabulary_path: str
) -> LanguageModel:
    """Load a saved model. The vocabulary file may have moved, but its checksum must match."""
    if not files.exists(spark, f"{folder}/model.json"):
        raise ValueError(f"there is no whole language model in {folder}")
    metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
    if metadata["vocabulary_sha256"] != _file_sha256(vocabulary_path):
        raise ValueError(f"the model in {folder} was fitted to another vocabulary")
    counts_df = spark.read.schema(_WORD_COUNTS_SCHEMA).parquet(
        files.escape_glob(f"{folder}/counts")
    )
    weights = np.array(metadata["weights"])
    spectrum = dict(metadata["spectrum"])
    return LanguageModel(
        vocabulary_path, weights, counts_df, metadata["tokens"], spectrum
    )


def _file_sha256(path: str) -> str:
    return sha256(Path(path).read_bytes()).hexdigest()


def _collect_frequent_words(model: LanguageModel, limit: int) -> pa.Table:
    """Collect the end marker and frequent words, using the lowest power-of-two count threshold
    that selects at most ``limit`` words."""
    buckets = sorted(model.spectrum, reverse=True)
    cumulative_words = accumulate(model.spectrum[bits] for bits in buckets)
    cutoff_bits = next(
        (bits for bits, n_words in zip(buckets, cumulative_words) if n_words > limit), 0
    )
    is_frequent = f"count >= {2**cutoff_bits} AND length(word) <= {_COMMON_BYTES}"
    return (
        model.counts.filter(f"({is_frequent}) OR length(word) = 0")
        .toArrow()
        .combine_chunks()
    )


def _append_end_marker(words: pa.Array) -> pa.Array:
    return pa.concat_arrays([words, pa.array([b""])])


def _count_words(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        distinct_words, word_ids = split_words(
            lower_case(from_binary(batch["text"]))
        ).numbered()
        counts = np.append(np.bincount(word_ids), len(batch))
        yield pa.record_batch(
            {"word": _append_end_marker(distinct_words), "count": counts}
        )


def _compute_expected_counts(
    batches: Batches, vocabulary: Callable[[], Vocabulary], weights: np.ndarray
) -> Batches:
    piece_counts = np.zeros(len(weights))
    for batch in rebatch_by_text_size(batches):
        is_end = pc.binary_length(batch["text"]).to_numpy() == 0
        counts = batch["count"].to_numpy()
        words = from_binary(batch["text"].filter(~is_end))
        piece_counts += expected_piece_counts(
            vocabulary(), weights, words, counts[~is_end]
        )
        piece_counts[-1] += counts[is_end].sum()
    yield pa.record_batch(
        {"piece": np.flatnonzero(piece_counts), "uses": piece_counts[piece_counts > 0]}
    )


def _score_batches(
    batches: Batches,
    vocabulary: Callable[[], Vocabulary],
    weights: np.ndarray,
    common: Broadcast,
) -> Batches:
    for batch in rebatch_by_text_size(batches):
        words = split_words(lower_case(from_binary(batch["text"])))
        (distinct_words, word_ids), row_indices = words.numbered(), words.owners()
        lookup_indices = pc.index_in(
            _append_end_marker(distinct_words), common.value["word"]
        )
        counts = common.value["count"].take(lookup_indices).fill_null(0).to_numpy()
        word_log_probs = log_marginals(
            vocabulary(), weights, from_binary(distinct_words)
        )
        token_stats = (
            np.append(word_log_probs, weights[-1]),
            counts > 0,
            np.log10(counts + SMOOTHING),
        )
        log_likelihood, n_known, log_counts = (
            np.bincount(row_indices, values[word_ids], len(batch)) + values[-1]
            for values in token_stats
        )
        is_rare = (counts == 0)[word_ids]
        rare_keys, rare_counts = np.unique(
            row_indices[is_rare] << 32 | word_ids[is_rare], return_counts=True
        )
        offsets = offsets_of(np.bincount(rare_keys >> 32, minlength=len(batch))).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(words.offsets) + 1,
                "score": log_likelihood / math.log(10),
                "known": n_known.astype(np.int64),
                "log_counts": log_counts,
                "rare": pa.ListArray.from_arrays(
                    offsets, distinct_words.take(rare_keys & 0xFFFFFFFF)
                ),
                "repeats": pa.ListArray.from_arrays(offsets, rare_counts),
            }
        )
