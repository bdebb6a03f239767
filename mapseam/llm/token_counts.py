"""Vectorised token counting for SentencePiece byte-pair encoding (BPE) models.

The distinct pre-tokens of a batch are stored as one ragged array of symbols. In each iteration,
every sequence merges its lowest-ranked pair. Once a sequence has no mergeable pairs, its
remaining symbols are its tokens.
"""

from __future__ import annotations

import heapq
import sys
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from mapseam.llm.documents import select_texts
from mapseam.llm.encoding import make_cached_loader
from mapseam.llm.ragged import (
    Batches,
    Ragged,
    distinct_pieces,
    from_binary,
    offsets_of,
    rebatch_by_text_size,
)

# The vectorised path needs one iteration per merge. Sequences longer than this, such as a page
# of one repeated letter, use a heap instead to apply the same merges in O(n log n).
_STEPPED_SYMBOLS = 256
_BLANK = "\u2581"


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` per row, matching SentencePiece on the full text.

    BOS and EOS tokens are not counted, and special token strings are treated as plain text. Null
    or empty texts have zero bytes and tokens. Duplicate rows and rows with a null id are each
    counted, other columns are ignored, and empty input returns no rows. No shuffle is needed.
    Raises ``ValueError`` if the model is not BPE with byte fallback.
    """
    PieceCounter(Path(model_path).read_bytes()).check_model()
    get_counter = make_cached_loader(docs.sparkSession, PieceCounter, model_path)

    def add_token_counts(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            counts = pa.array(get_counter().count(batch["text"].to_pylist()))
            yield batch.drop_columns("text").append_column("n_tokens", counts)

    df = select_texts(docs).selectExpr("*", "bigint(octet_length(text)) AS n_bytes")
    return df.mapInArrow(add_token_counts, "doc_id long, n_bytes long, n_tokens long")


class PieceCounter:
    """Count tokens using a model's merge tables. The vocabulary size is the "no piece" sentinel."""

    def __init__(self, model: bytes) -> None:
        sp = self._library = SentencePieceProcessor(model_proto=model)
        self._none = sp.get_piece_size()
        reserved_checks = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        vocab = self._pieces = {
            sp.id_to_piece(piece_id).replace(_BLANK, " "): piece_id
            for piece_id in range(self._none)
            if not any(check(piece_id) for check in reserved_checks)
        }
        scores = [*map(sp.get_score, range(self._none)), -np.inf]
        self._ranks = np.unique(np.negative(scores), return_inverse=True)[1]
        self._symbols = np.full(sys.maxunicode + 1, self._none, np.int32)
        merges, bigrams = {}, set()
        for piece, piece_id in vocab.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = piece_id
            for split in range(1, len(piece)):
                if piece[:split] in vocab and piece[split:] in vocab:
                    merges[vocab[piece[:split]] << 32 | vocab[piece[split:]]] = piece_id
            bigrams.update(
                a << 32 | b for a, b in pairwise(vocab.get(c, 0) for c in piece)
            )
        self._pairs = pd.Index(list(merges))
        self._neighbours = pd.Index(list(bigrams))
        self._merges, self._merged = merges, np.array(
            [*merges.values(), self._none], np.int32
        )

    def check_model(self) -> None:
        """Raise if counts differ from SentencePiece on any piece or on unknown characters."""
        test_texts = [f"{a}{b} \U000f0000\U000f0001" for a, b in pairwise(self._pieces)]
        if self.count(test_texts).tolist() != list(
            map(len, self._library.encode(test_texts))
        ):
            raise ValueError(
                "the model is not plain byte-pair encoding with byte fallback"
            )

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalised = [
            self._library.normalize(text).replace(_BLANK, " ") for text in texts
        ]
        text = from_binary(pa.array(normalised, pa.large_string()))
        is_space = text.values == ord(" ")
        words, indexes, _ = distinct_pieces(text, is_space[1:] & ~is_space[:-1])
        return Ragged(self._word_counts(words)[indexes.values], indexes.offsets).sums()

    def _word_counts(self, words: pa.Array) -> np.ndarray:
        joined = from_binary(words).values.tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        symbols = self._symbols[code_points]
        offsets = offsets_of(pc.utf8_length(words).to_numpy())
        # Split between characters that are never adjacent in a piece, as no merge can span them.
        is_start = np.ones(len(symbols) + 1, bool)
        is_start[1:-1] = (
            self._neighbours.get_indexer(_pair_keys(symbols[:-1], symbols[1:])) < 0
        )
        is_start[offsets] = True
        bounds = np.flatnonzero(is_start)
        starts, lengths = bounds[:-1], np.diff(bounds)
        is_short = lengths <= _STEPPED_SYMBOLS
        counts = np.zeros(len(symbols), np.int32)
        short_symbols = symbols[np.repeat(is_short, lengths)]
        counts[starts[is_short]] = self._merge_in_step(short_symbols, lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            counts[start] = self._merge_from_heap(
                symbols[start : start + length].tolist()
            )
        # Byte fallback: an out-of-vocabulary character becomes one token per UTF-8 byte.
        unknown = np.flatnonzero(symbols == self._none)
        counts[unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[unknown], "right"
        )
        return Ragged(counts, offsets).sums()

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's token count after merging. Rank ties go to the leftmost pair."""
        token_counts = np.empty(len(lengths), np.int64)
        active = np.arange(len(lengths))
        # Append an unmergeable sentinel to each sequence to prevent merges across sequences.
        symbols = np.insert(symbols, np.cumsum(lengths), self._none)
        lengths = lengths + 1
        merged = self._merge_of(symbols, np.roll(symbols, -1))
        while len(active):
            rank_keys = self._ranks.take(merged) << 32 | np.arange(len(merged))
            best_pos = (
                np.minimum.reduceat(rank_keys, offsets_of(lengths)[:-1]) & 0xFFFFFFFF
            )
            can_merge = merged[best_pos] != self._none
            token_counts[active] = lengths - 1
            pos = best_pos[can_merge]
            symbols[pos] = merged[pos]
            merged[pos - 1] = self._merge_of(symbols[pos - 1], symbols[pos])
            merged[pos] = self._merge_of(symbols[pos], symbols[pos + 2])
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[pos + 1] = False
            symbols = symbols[keep_mask]
            merged = merged[keep_mask]
            active = active[can_merge]
            lengths = lengths[can_merge] - 1
        return token_counts

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(_pair_keys(left, right))]

    def _merge_from_heap(self, symbols: list[int]) -> int:
        num_tokens = len(symbols)
        symbols.append(self._none)
        next_pos = list(range(1, num_tokens + 2))
        prev_pos = list(range(-1, num_tokens))

        def get_merged_id(pos: int) -> int:
            return self._merges.get(
                symbols[pos] << 32 | symbols[next_pos[pos]], self._none
            )

        def make_heap_key(pos: int) -> int:
            return self._ranks.item(get_merged_id(pos)) << 32 | pos

        heap = sorted(map(make_heap_key, range(num_tokens)))
        while heap:
            heap_key = heapq.heappop(heap)
            pos = heap_key & 0xFFFFFFFF
            if get_merged_id(pos) != self._none and heap_key == make_heap_key(pos):
                symbols[pos], symbols[next_pos[pos]] = get_merged_id(pos), self._none
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                num_tokens -= 1
                for changed_pos in {max(prev_pos[pos], 0), pos}:
                    heapq.heappush(heap, make_heap_key(changed_pos))
        return num_tokens


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
