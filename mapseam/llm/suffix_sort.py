"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Ranks are precomputed only for a sample of suffixes: those whose position modulo the period is
in the cover. For any two positions, there is a common offset smaller than the period that shifts
both to sampled positions. Two suffixes with a common prefix of at least one period can therefore
be compared with one lookup, regardless of the prefix length, and the suffix array can be built
one bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from mapseam.functions.kernels import run_start_mask

# Every residue modulo the period is the difference of two elements of the cover.
PERIOD = 64
COVER = (1, 2, 3, 6, 15, 17, 35, 43, 60)
BUCKET_SUFFIXES = 1 << 14

_IS_SAMPLED = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
)
_COMMON_STEP = (_IS_SAMPLED[:, None] & _IS_SAMPLED[None]).argmax(axis=2)
_PLACE_IN_COVER = np.searchsorted(COVER, np.arange(PERIOD))


def sorted_buckets(
    text: np.ndarray, starts: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
) -> Iterator[np.ndarray]:
    """Yield the suffix array for the ``starts`` positions of a byte array, in consecutive buckets.

    Suffixes that share their first eight bytes are in the same bucket.
    """
    padded = np.r_[text, np.zeros(PERIOD, np.uint8)]
    prefixes = sliding_byte_view(padded, f"S{PERIOD}")
    ranks = _sample_ranks(prefixes, len(text))
    bucket_keys = sliding_byte_view(padded, ">u8")[starts].astype(np.uint64)
    stride = max(bucket_size // 32, 1)
    splitters = np.unique(np.sort(bucket_keys[::stride])[:: bucket_size // stride])
    bucket_ids = np.searchsorted(splitters, bucket_keys, "right").astype(np.int32)
    for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
        suffixes = starts[bucket_ids == bucket_id]
        sort_keys = prefixes[suffixes]
        order = np.argsort(sort_keys)
        yield _break_ties(suffixes[order], run_start_mask(sort_keys[order]), ranks)


def sliding_byte_view(text: np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding window view with one fixed-width ``dtype`` value at each byte offset."""
    return np.ndarray(
        max(len(text) - np.dtype(dtype).itemsize + 1, 0), dtype, text, strides=(1,)
    )


def _sample_ranks(prefixes: np.ndarray, length: int) -> np.ndarray:
    """Rank the sampled suffixes by their first ``PERIOD`` bytes, then by prefix doubling."""
    sample = np.add.outer(np.arange(0, length, PERIOD), COVER).ravel()
    keys = prefixes[sample[sample < length]]
    ranks = np.empty(len(keys), np.int64)
    slots = np.arange(len(keys))
    tied = np.arange(len(keys))
    offset = len(COVER)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_start = run_start_mask(keys[order])
        ranks[tied] = np.maximum.accumulate(np.where(is_start, slots, 0))
        still_tied = _is_tied(is_start)
        tied, slots = tied[still_tied], slots[still_tied]
        keys = (ranks[tied] << 32) + _rank_of(ranks, tied + offset)
        offset *= 2
    return ranks


def _break_ties(
    suffixes: np.ndarray, is_start: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Sort all runs of suffixes with equal prefixes by sample rank, using vectorised quicksort."""
    slots = np.arange(len(suffixes))
    rng = np.random.default_rng(0)
    while (still_tied := _is_tied(is_start)).any():
        slots = slots[still_tied]
        is_start = is_start[still_tied]
        tied, run_ids, starts = (
            suffixes[slots],
            np.cumsum(is_start) - 1,
            np.flatnonzero(is_start),
        )
        pivots = tied[rng.integers(starts, np.r_[starts[1:], len(tied)])][run_ids]
        offset = _COMMON_STEP[tied % PERIOD, pivots % PERIOD]
        rank, pivot_rank = (
            _rank_of(ranks, _sample_number(pos + offset)) for pos in (tied, pivots)
        )
        keys = 3 * run_ids + np.sign(rank - pivot_rank)
        order = np.argsort(keys, kind="stable")
        suffixes[slots], is_start = tied[order], run_start_mask(keys[order])
    return suffixes


def _sample_number(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(COVER) + _PLACE_IN_COVER[positions % PERIOD]


def _rank_of(ranks: np.ndarray, sample_idx: np.ndarray) -> np.ndarray:
    """Look up sample ranks, using negative ranks past the end so shorter suffixes sort first."""
    result = len(ranks) - 1 - sample_idx
    in_bounds = result >= 0
    result[in_bounds] = ranks[sample_idx[in_bounds]]
    return result


def _is_tied(is_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that belong to a run of two or more."""
    return ~(is_start & np.r_[is_start[1:], True])
