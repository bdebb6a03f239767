"""Marginalize over all segmentations of words into the pieces of a fixed vocabulary.

A word's lattice has a node at each byte boundary and an edge for each matching piece. The
forward algorithm sums over all paths in log space, vectorized across words. Words are split
into lanes of bounded length, so a long run of text without spaces takes no more steps than a
short word. Each lane first computes a transfer matrix from the preceding nodes to its own
final nodes, and is then run from its actual initial state.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from mapseam.llm.ragged import Ragged, offsets_of, concat_ranges

LANE_BYTES = 256
_SPACE_MARKER = "▁"
# Finite substitute for log(0), so that subtracting it from itself does not produce NaN.
_LOG_ZERO = -1e30


class Vocabulary:
    """The ``pieces`` of a SentencePiece model as bytes, with their ``prior`` probabilities.

    Every byte is a piece, so any text can be segmented. The last piece is the empty end-of-text
    marker. Unigram model scores are used directly as log-probabilities. BPE model scores are
    only frequency ranks, so they are converted to probabilities using Zipf's law.
    """

    def __init__(self, model_proto: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model_proto)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_scores = {
            processor.id_to_piece(piece_id)
            .replace(_SPACE_MARKER, " ")
            .encode(): processor.get_score(piece_id)
            for piece_id in range(processor.get_piece_size())
            if not any(check(piece_id) for check in reserved_checks)
        }
        if any(b" " in piece.lstrip(b" ") for piece in piece_scores):
            raise ValueError("the vocabulary has pieces that span several words")
        scores = np.array(list(piece_scores.values()))
        are_ranks = np.array_equal(scores, np.rint(scores))
        unnormalized = (
            1 / pd.Series(-scores).rank().to_numpy() if are_ranks else np.exp(scores)
        )
        missing_bytes = [
            byte for n in range(256) if (byte := bytes([n])) not in piece_scores
        ]
        self.pieces = [*piece_scores, *missing_bytes, b""]
        unnormalized = np.append(
            unnormalized, np.full(len(missing_bytes) + 1, unnormalized.min())
        )
        self.prior = unnormalized / unnormalized.sum()
        self.endings = _SuffixTrie(self.pieces)
        self.beginnings = _SuffixTrie([piece[::-1] for piece in self.pieces])


def log_marginals(
    vocabulary: Vocabulary,
    weights: np.ndarray,
    words: Ragged,
    lane_bytes: int = LANE_BYTES,
) -> np.ndarray:
    """Return the natural log of each space-prefixed word's probability over all segmentations.

    ``weights`` holds the log-probability of each piece.
    """
    prefixed = _prepend_space(words)
    return vocabulary.endings.lattice(prefixed, weights).forward(lane_bytes)[
        prefixed.offsets[1:] - 1
    ]


def expected_piece_counts(
    vocabulary: Vocabulary,
    weights: np.ndarray,
    words: Ragged,
    word_counts: np.ndarray,
    lane_bytes: int = LANE_BYTES,
) -> np.ndarray:
    """Compute expected piece counts with the forward-backward algorithm, weighted by word count."""
    prefixed = _prepend_space(words)
    reversed_words = Ragged(
        prefixed.values[::-1], prefixed.offsets[-1] - prefixed.offsets[::-1]
    )
    lattice = vocabulary.endings.lattice(prefixed, weights)
    log_alpha = lattice.forward(lane_bytes)
    log_beta = vocabulary.beginnings.lattice(reversed_words, weights).forward(
        lane_bytes
    )[::-1]
    first_indices = prefixed.offsets[:-1]
    last_indices = prefixed.offsets[1:] - 1
    prefix_scores = np.roll(log_alpha, 1)
    suffix_scores = np.roll(log_beta, -1)
    prefix_scores[first_indices] = suffix_scores[last_indices] = 0
    suffix_scores += np.repeat(
        np.log(word_counts) - log_alpha[last_indices], np.diff(prefixed.offsets)
    )
    piece_counts = np.zeros(len(weights))
    ends = np.arange(len(log_alpha))
    for lookback in range(lattice.reach.max(initial=0)):
        ends = ends[lattice.reach[ends] > lookback]
        longest = lattice.longest[ends]
        edge_counts = np.exp(
            prefix_scores[ends - lookback]
            + lattice.edges[lookback, longest]
            + suffix_scores[ends]
        )
        piece_counts += np.bincount(
            vocabulary.endings.shorter[lookback, longest], edge_counts, len(weights)
        )
    return piece_counts


class _Lattice(NamedTuple):
    """Word lattices, stored as the ``longest`` piece ending at each byte and its length, ``reach``.

    Every other piece ending at that byte is a suffix of the longest. ``edges[n, piece]`` is the
    weight of the piece's suffix of n + 1 bytes.
    """

    offsets: np.ndarray
    longest: np.ndarray
    reach: np.ndarray
    edges: np.ndarray

    def forward(self, lane_bytes: int) -> np.ndarray:
        """Return the total log-probability of all paths from a word's start to each byte's end."""
        lanes_per_word = -(-np.diff(self.offsets) // lane_bytes)
        index_in_word = concat_ranges(np.zeros_like(lanes_per_word), lanes_per_word)
        starts = (
            np.repeat(self.offsets[:-1], lanes_per_word) + index_in_word * lane_bytes
        )
        lengths = np.diff(starts, append=self.offsets[-1])
        is_first = index_in_word == 0
        log_alpha = np.empty(len(self.longest))
        self._run(
            starts[is_first],
            lengths[is_first],
            np.zeros((1, len(lanes_per_word))),
            log_alpha,
        )
        remaining_starts = starts[~is_first]
        initial_states = self._entries(
            remaining_starts - lane_bytes, index_in_word[~is_first], lane_bytes
        )
        self._run(remaining_starts, lengths[~is_first], initial_states, log_alpha)
        return log_alpha

    def _entries(
        self, prev_starts: np.ndarray, index_in_word: np.ndarray, lane_bytes: int
    ) -> np.ndarray:
        """Compute each lane's initial state by chaining the preceding lanes' transfer matrices."""
        width = self.reach.max(initial=1)
        log_identity = np.where(np.eye(width, dtype=bool), 0, _LOG_ZERO)
        starts = np.repeat(prev_starts, width)
        final_states = self._run(
            starts,
            np.full_like(starts, lane_bytes),
            np.tile(log_identity, len(prev_starts)),
        )
        initial_states = np.empty((width, len(prev_starts)))
        for lane in range(len(prev_starts)):
            prev_state = (
                log_identity[0]
                if index_in_word[lane] == 1
                else initial_states[:, lane - 1]
            )
            transfer = final_states[:, lane * width : (lane + 1) * width]
            initial_states[:, lane] = _logsumexp(transfer.T + prev_state[:, None])
        return initial_states

    def _run(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        initial_states: np.ndarray,
        log_alpha: np.ndarray | None = None,
    ) -> np.ndarray:
        """Advance all lanes one byte at a time. Row n of the state is the node n bytes back.

        Fills ``log_alpha`` in place if given, and returns the final state of the longest lanes.
        """
        order = np.argsort(-lengths, kind="stable")
        width = self.reach.max(initial=1)
        starts = starts[order]
        state = initial_states[:, order]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        for step, n_active in enumerate(active_counts):
            positions = starts[:n_active] + step
            lookback = self.reach[positions].max()
            node_scores = _logsumexp(
                self.edges[:lookback].take(self.longest[positions], 1)
                + state[:lookback, :n_active]
            )
            state = np.vstack([node_scores, state[: width - 1, :n_active]])
            if log_alpha is not None:
                log_alpha[positions] = node_scores
        return state


class _SuffixTrie:
    """A trie of reversed pieces, used to find the longest piece ending at each byte."""

    def __init__(self, pieces: list[bytes]) -> None:
        self._none = len(pieces) - 1
        self._lengths = np.array(list(map(len, pieces)), np.int32)
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        self._bytes = np.array([piece_ids[bytes([n])] for n in range(256)], np.int32)
        # ``shorter[n, piece]`` is the id of its (n + 1)-byte suffix, defaulting to the empty piece.
        self.shorter = np.full((self._lengths.max(), len(pieces)), self._none, np.int32)
        nodes, transitions = dict(piece_ids), {}
        for piece_id, piece in enumerate(pieces):
            for lookback in range(len(piece)):
                suffix = piece[-lookback - 1 :]
                self.shorter[lookback, piece_id] = piece_ids.get(suffix, self._none)
                transitions[nodes[suffix[1:]] << 8 | suffix[0]] = nodes.setdefault(
                    suffix, len(nodes)
                )
        self._steps = pd.Index(list(transitions))
        self._targets = np.array(list(transitions.values()))
        self._weights = self._edges = None

    def lattice(self, words: Ragged, weights: np.ndarray) -> _Lattice:
        """Build the lattices for ``words``, using ``weights`` as piece log-probabilities."""
        longest = self._bytes[words.values]
        is_word_start = np.zeros(len(longest), bool)
        is_word_start[words.offsets[:-1]] = True
        ends = starts = np.flatnonzero(~is_word_start)
        node = longest[ends].astype(np.int64)
        while len(ends):
            transition = self._steps.get_indexer(node << 8 | words.values[starts - 1])
            is_match = transition >= 0
            ends = ends[is_match]
            starts = starts[is_match] - 1
            node = self._targets[transition[is_match]]
            is_piece = node < self._none
            can_extend = ~is_word_start[starts]
            longest[ends[is_piece]] = node[is_piece]
            ends = ends[can_extend]
            starts = starts[can_extend]
            node = node[can_extend]
        if weights is not self._weights:
            self._weights, self._edges = (
                weights,
                np.append(weights[:-1], _LOG_ZERO)[self.shorter],
            )
        return _Lattice(words.offsets, longest, self._lengths[longest], self._edges)


def _prepend_space(words: Ragged) -> Ragged:
    prefixed = np.insert(words.values, words.offsets[:-1], ord(" "))
    return Ragged(prefixed, offsets_of(np.diff(words.offsets) + 1))


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    """Compute the log-sum-exp of each column. Overwrites ``terms`` in place."""
    column_max = terms.max(axis=0)
    terms -= column_max
    return column_max + np.log(
        np.exp(np.maximum(terms, -700, out=terms), out=terms).sum(axis=0)
    )
