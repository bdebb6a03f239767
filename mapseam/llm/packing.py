"""Order-preserving packing of documents into fixed-length training sequences.

The token id stream is split into sequences by dynamic programming. The cost of a cut is the
padding of the sequence it ends, plus a penalty if it falls inside a document: a small one at
a sentence boundary and a larger one elsewhere. The stream is packed in independent runs
(batches) of a given size, which adds at most one underfilled sequence per run.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mapseam.llm.encoding import EncodedDocuments, WordEncoder, make_cached_loader
from mapseam.llm.ordering import MAX_SHARDS, SHARD_BYTES, ordered_shards
from mapseam.llm.ragged import GROUP_BYTES, Batches, Ragged, rebatch_by_text_size

_PIECES_SCHEMA = (
    "doc_id long, doc_order long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
# Number of candidate cuts per sequence length inside a long sentence.
_FORCED_CUTS = 128


class CutPenalties(NamedTuple):
    """Penalty for each type of cut inside a document, measured in padding tokens."""

    between_sentences: int = 16
    within_sentence: int = 64


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 2048,
    penalties: CutPenalties = CutPenalties(),
    order_by: str | None = "doc_id",
    shard_bytes: int = SHARD_BYTES,
    max_shards: int = MAX_SHARDS,
    run_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    Every token belongs to exactly one piece. A piece holds ``length`` of its document's
    ``doc_tokens`` tokens, beginning at ``start``, as little-endian 32-bit ``ids``. It is located
    at ``offset`` in ``sequence_id``. Sequence ids are deterministic and monotonically
    increasing, but not consecutive.

    Documents are sorted by the integer SQL expression ``order_by``, returned as ``doc_order``;
    nulls sort last and ties are broken by a hash of id and text. ``None`` selects a hash
    order that spreads out duplicate rows. Null or empty text encodes to just ``end_id``, and
    long text spans multiple sequences. Duplicate rows are each packed, other columns are
    ignored, and empty input returns no rows.

    Each task packs one shard from ``ordered_shards``, holding ``run_bytes`` of text at a time.
    Sequences never cross run or shard boundaries, so the output also depends on
    ``shard_bytes``, ``max_shards`` and ``run_bytes``.
    """
    if length < 1 or min(penalties) < 0:
        raise ValueError(
            "a sequence must hold at least one token, and no penalty be negative"
        )
    encoder = make_cached_loader(docs.sparkSession, WordEncoder, tokenizer_path)
    pack = partial(
        _pack_shard, encoder=encoder, end_id=end_id, length=length, penalties=penalties
    )
    shards_df = ordered_shards(docs, order_by, shard_bytes, max_shards)
    return shards_df.mapInArrow(
        lambda batches: pack(rebatch_by_text_size(batches, run_bytes)), _PIECES_SCHEMA
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], length: int
) -> list[int]:
    """Return the cuts from the first position to the last that minimize padding plus penalties.

    Adjacent positions must be at most ``length`` apart. The total padding up to a cut is
    ``length`` per sequence minus the cut's position, so its optimal predecessor is the
    lowest-cost cut within ``length``. A monotonic queue tracks this sliding-window minimum.
    """
    costs, predecessors, queue = [0], [0], deque([0])
    for i in range(1, len(positions)):
        min_position = positions[i] - length
        while positions[queue[0]] < min_position:
            queue.popleft()
        predecessors.append(queue[0])
        costs.append(cost := costs[queue[0]] + length + penalties[i])
        while queue and costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(i)
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[i] for i in reversed(cut_indices)]


def _candidate_cuts(
    encoded: EncodedDocuments, length: int, penalties: CutPenalties
) -> tuple[list, list]:
    doc_offsets = encoded.ids.offsets
    costs = np.full(doc_offsets[-1] + 1, -1, np.int32)
    costs[encoded.sentence_ends] = penalties.between_sentences
    costs[doc_offsets] = 0
    boundaries = np.flatnonzero(costs >= 0)
    grid = np.arange(0, doc_offsets[-1], max(length // _FORCED_CUTS, 1))
    sentence_length = np.diff(boundaries)[
        np.searchsorted(boundaries, grid, "right") - 1
    ]
    is_long = sentence_length > min(length, penalties.within_sentence)
    costs[grid[is_long & (costs[grid] < 0)]] = penalties.within_sentence
    positions = np.flatnonzero(costs >= 0)
    return positions.tolist(), costs[positions].tolist()


def _pack_shard(
    runs: Batches,
    encoder: Callable[[], WordEncoder],
    end_id: int,
    length: int,
    penalties: CutPenalties,
) -> Batches:
    sequence_count = 0
    for batch in runs:
        encoded = encoder().encode(batch["text"], end_id)
        token_ids = encoded.ids
        cuts = np.array(
            find_optimal_cuts(*_candidate_cuts(encoded, length, penalties), length)
        )
        boundaries = np.union1d(cuts, token_ids.offsets)
        starts = boundaries[:-1]
        doc_indices = token_ids.owners(starts)
        sequence_indices = np.searchsorted(cuts, starts, "right") - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "doc_order": batch["doc_order"].take(doc_indices),
                "start": starts - token_ids.offsets[doc_indices],
                "length": np.diff(boundaries),
                "doc_tokens": np.diff(token_ids.offsets)[doc_indices],
                "sequence_id": (batch["shard"][0].as_py() << 32)
                + sequence_count
                + sequence_indices,
                "offset": starts - cuts[sequence_indices],
                "ids": Ragged(token_ids.values, boundaries).to_binary(),
            }
        )
        sequence_count += len(cuts) - 1
    # Release Arrow's pooled memory, which the worker would otherwise hold while idle.
    pa.default_memory_pool().release_unused()
