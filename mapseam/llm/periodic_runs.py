"""Detection of periodic runs (tandem repeats) in text using multi-scale minimizers.

Scale k detects periods from 2k to 4k - 1. Such a run contains a window of k n-grams, each of
k words, twice and one period apart, so the window's smallest n-gram appears as a minimizer
twice at that distance. Each such seed pair is extended in both directions while the words match.
Periods below the finest scale are found by comparing the text with itself at each lag.

N-gram ids are assigned by prefix doubling rather than hashing, so the result is exact. An n-gram
that occurs only once in its text gets no id, so ordinary prose is pruned after a few doublings.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from mapseam.llm.documents import select_texts, replace_document_text
from mapseam.llm.ragged import (
    Batches,
    Ragged,
    from_binary,
    concat_ranges,
    rebatch_by_text_size,
)
from mapseam.llm.words import Words, split_words

MIN_WORDS = 12
# The finest scale uses n-grams of 2 ** 3 words.
_FINEST_LEVEL = 3
_UNIQUE = -1
# An odd multiplier permutes the n-gram ids pseudo-randomly without collisions.
_HASH_MULTIPLIER = 2654435761
_RUN_FIELDS = ("start", "length", "period")
_RUNS_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>,"
    " n_dropped long, collapsed string"
)


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``doc_id, n_words, runs, n_dropped, collapsed`` for the full text of each row.

    A run is a span of at least ``min_words`` words that covers its smallest period at least
    twice and cannot be extended in either direction. ``runs`` lists ``start, length, period``
    in words, sorted by start and then period. Runs may overlap and nest. ``collapsed`` is the
    text with every word after the first period of any run removed, along with the whitespace
    preceding that word. Text without runs is unchanged.

    Null text is treated as empty and has no runs. Duplicate rows and rows with null ids each get
    their own result, other columns are ignored, and empty input returns no rows. No shuffle is
    required, and a text of n words takes O(n log^2 n) time.
    """
    return select_texts(docs).mapInArrow(
        partial(_find_in_batches, min_words=min_words), _RUNS_SCHEMA
    )


def collapse_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Replace each row's text with the ``collapsed`` text from ``find_periodic_runs``.

    All rows, including duplicates, and all columns are preserved. An integer ``n_chars`` column
    is recomputed. Null and empty texts are unchanged, long texts are processed in full, and empty
    input returns no rows. Ids and other columns, regardless of name, do not affect the result
    and are never sent to Python. No shuffle is required.
    """

    def collapse_text(text: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            {"doc_id": pa.nulls(len(text)), "text": text.fill_null("")}
        )
        chunks = [
            result["collapsed"] for result in _find_in_batches([batch], min_words)
        ]
        collapsed = pa.chunked_array(chunks, pa.string()).combine_chunks()
        return pc.if_else(text.is_valid(), collapsed, None)

    text_col = arrow_udf(collapse_text, "string")("text").alias("text")
    return replace_document_text(docs.select(expr("struct(*) AS document"), text_col))


def maximal_runs(symbols: np.ndarray, min_length: int = MIN_WORDS) -> np.ndarray:
    """Return the ``start``, ``end`` and smallest ``period`` of all runs as a three-row array."""
    levels = _build_ngram_ids(symbols)
    candidates = [_runs_at_lag(symbols, lag) for lag in range(1, 2 << _FINEST_LEVEL)]
    for level in range(_FINEST_LEVEL, len(levels)):
        size, ngram_ids = 1 << level, levels[level]
        candidates.append(
            _extended(
                levels, *_find_seed_pairs(_minimizers(ngram_ids, size), ngram_ids, size)
            )
        )
    start, end, period = runs = np.hstack(candidates)
    start, end, period = runs = runs[
        :, end - start >= np.maximum(min_length, 2 * period)
    ]
    # Deduplicate on (start, end): a run is also detected at multiples of its period.
    sort_order = np.lexsort((period, start))
    first_indices = np.unique((start << 32 | end)[sort_order], return_index=True)[1]
    return runs[:, sort_order[np.sort(first_indices)]]


def _runs_at_lag(symbols: np.ndarray, lag: int) -> np.ndarray:
    is_match = np.concatenate([[False], symbols[lag:] == symbols[:-lag], [False]])
    start, stop = np.flatnonzero(is_match[1:] != is_match[:-1]).reshape(-1, 2).T
    return np.stack([start, stop + lag, np.full_like(start, lag)])[
        :, stop - start >= lag
    ]


def _build_ngram_ids(symbols: np.ndarray) -> list[np.ndarray]:
    """Assign ids to repeated n-grams by start position; level k covers n-grams of 2 ** k symbols."""
    levels = []
    positions = np.arange(len(symbols))
    keys = symbols
    while len(positions):
        codes = pd.factorize(keys)[0]
        is_repeated = np.bincount(codes)[codes] > 1
        positions = positions[is_repeated]
        size = 1 << len(levels)
        levels.append(ngram_ids := np.full(len(symbols) + 1, _UNIQUE, np.int32))
        ngram_ids[positions] = codes[is_repeated]
        positions = positions[ngram_ids[positions + size] != _UNIQUE]
        keys = ngram_ids[positions].astype(np.int64) << 32 | ngram_ids[positions + size]
    return levels


def _minimizers(ngram_ids: np.ndarray, width: int) -> np.ndarray:
    """Return the position of each window's leftmost minimizer, using van Herk's algorithm."""
    positions = np.flatnonzero(ngram_ids != _UNIQUE)
    keys = (
        ngram_ids[positions].astype(np.int64) * _HASH_MULTIPLIER & 0x7FFFFFFF
    ) << 32 | positions
    blocks = np.pad(keys, (0, -len(positions) % width)).reshape(-1, width)
    prefix_min = np.minimum.accumulate(blocks, axis=1).ravel()[
        width - 1 : len(positions)
    ]
    suffix_min = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[
        : len(prefix_min)
    ]
    return pd.unique(np.minimum(suffix_min, prefix_min) & 0xFFFFFFFF)


def _find_seed_pairs(
    positions: np.ndarray, ngram_ids: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs of equal minimizers whose distance is in ``[2 * size, 4 * size)``.

    In a run with a shorter period, consecutive occurrences of a minimizer are adjacent or overlap.
    If both members of a pair have such a successor, the successors extend to the same span.
    Skipping these redundant pairs keeps the pair count linear in the text length.
    """
    keys = np.sort(ngram_ids[positions].astype(np.int64) << 32 | positions)
    gap = np.diff(keys, append=np.iinfo(np.int64).max)
    min_gap = pd.Series(gap).groupby(keys >> 32).transform("min").to_numpy()
    has_successor = (gap == min_gap) & (gap <= size)
    tail_keys = keys[~has_successor]

    def find_pairs(
        candidate_keys: np.ndarray, min_offset: int
    ) -> tuple[np.ndarray, np.ndarray]:
        low, high = np.searchsorted(
            candidate_keys, [tail_keys + min_offset, tail_keys + min_offset + 2 * size]
        )
        return (
            np.repeat(tail_keys, high - low),
            candidate_keys[concat_ranges(low, high - low)],
        )

    left, right = np.hstack(
        [
            find_pairs(keys, 2 * size),
            find_pairs(keys[has_successor], 1 - 4 * size)[::-1],
        ]
    )
    return left & 0xFFFFFFFF, right & 0xFFFFFFFF


def _extended(
    levels: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Extend each seed pair to the maximal span whose period is the pair's distance."""
    start = left.copy()
    stop = left.copy()
    period = right - left
    for level, ngram_ids in reversed(list(enumerate(levels))):
        size = 1 << level
        stop += size * (
            (ngram_ids[stop] == ngram_ids[stop + period]) & (ngram_ids[stop] != _UNIQUE)
        )
        prev_start = np.maximum(start - size, -1)
        start -= size * (
            (ngram_ids[prev_start] == ngram_ids[prev_start + period])
            & (ngram_ids[prev_start] != _UNIQUE)
        )
    return np.stack([start, stop + period, period])[:, stop - start >= period]


def _find_in_batches(batches: Batches, min_words: int) -> Batches:
    for batch in rebatch_by_text_size(batches):
        words = split_words(from_binary(batch["text"]))
        row_indices = words.owners()
        # Include the row index in each symbol so that runs cannot cross document boundaries.
        start, end, period = maximal_runs(
            row_indices << 32 | words.numbered()[1], min_words
        )
        fields = [start - words.offsets[row_indices[start]], end - start, period]
        runs = pa.StructArray.from_arrays(fields, _RUN_FIELDS)
        drop_indices = np.flatnonzero(
            _coverage_mask(start + period, end, len(row_indices))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "runs": pa.ListArray.from_arrays(
                    np.searchsorted(start, words.offsets), runs
                ),
                "n_dropped": np.diff(np.searchsorted(drop_indices, words.offsets)),
                "collapsed": _drop_words(words, drop_indices)
                .to_binary()
                .cast(pa.string()),
            }
        )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    start_counts, end_counts = (
        np.bincount(endpoints, minlength=count + 1) for endpoints in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:count] > 0


def _drop_words(words: Words, drop_indices: np.ndarray) -> Ragged:
    """Remove the given words and their leading whitespace. None may be the first word of a text."""
    prev_ends = words.ends[drop_indices - 1]
    byte_indices = concat_ranges(prev_ends, words.ends[drop_indices] - prev_ends)
    values, offsets = words.text
    return Ragged(
        np.delete(values, byte_indices),
        offsets - np.searchsorted(byte_indices, offsets),
    )
