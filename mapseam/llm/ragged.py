"""Ragged arrays: variable-length sequences stored in flat arrays for processing within a task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Bytes of text that a task processes per batch, and the per-row overhead added to the text size.
GROUP_BYTES = 2 << 20
ROW_BYTES = 16


class Ragged(NamedTuple):
    """A ragged array in which sequence n is ``values[offsets[n]:offsets[n + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each sequence."""
        values = np.ascontiguousarray(self.values)
        buffers = map(
            pa.py_buffer, (self.offsets.astype(np.int64) * values.itemsize, values)
        )
        large_array = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, [None, *buffers]
        )
        return large_array.cast(pa.binary())

    def sums(self) -> np.ndarray:
        """Return the sum of each sequence."""
        return np.diff(offsets_of(self.values)[self.offsets])

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the sequence containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1


def from_binary(array: pa.Array, dtype: str = "u1") -> Ragged:
    """View a string or binary array as a ragged array of ``dtype``. The input must have no nulls."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return Ragged(values, (offsets - offsets[0]) // values.itemsize)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def distinct_pieces(
    text: Ragged, split_mask: np.ndarray
) -> tuple[pa.Array, Ragged, np.ndarray]:
    """Split texts after each byte flagged in ``split_mask`` and dictionary-encode the pieces.

    The mask excludes the final byte of the buffer. Returns the distinct pieces, each text as
    indices into them, and the start offset of each piece.
    """
    is_start = np.zeros(len(text.values) + 1, bool)
    is_start[1:-1] = split_mask
    is_start[text.offsets] = True
    boundaries = np.flatnonzero(is_start)
    encoded = Ragged(text.values, boundaries).to_binary().dictionary_encode()
    indices = Ragged(
        encoded.indices.to_numpy(), np.searchsorted(boundaries, text.offsets)
    )
    return encoded.dictionary.cast(pa.string()), indices, boundaries[:-1]


def rebatch_by_text_size(batches: Batches, target_bytes: int = GROUP_BYTES) -> Batches:
    """Regroup rows into batches of about ``target_bytes`` of ``text``.

    Output batches depend only on row order, not on the input batch boundaries.
    """
    pending, bytes_seen, current_group = [], 0, 0
    for batch in filter(len, batches):
        offsets = bytes_seen + offsets_of(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        group_ids, start = offsets[:-1] // target_bytes, 0
        for boundary in np.flatnonzero(np.diff(group_ids, prepend=current_group)):
            yield pa.concat_batches([*pending, batch.slice(start, boundary - start)])
            pending, start = [], boundary
        pending.append(pa.concat_batches([batch.slice(start)]))
        bytes_seen = offsets[-1]
        current_group = group_ids[-1]
    if pending:
        yield pa.concat_batches(pending)
