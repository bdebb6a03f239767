"""Split batches of text into words, represented as byte offsets or dictionary indices."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mapseam.llm.ragged import Ragged, offsets_of


class Words(NamedTuple):
    """Word spans: word n is ``text.values[starts[n]:ends[n]]``; text d starts at word ``offsets[d]``."""

    text: Ragged
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words as bytes and each word's index."""
        word_bytes = self.text.values[~_is_space(self.text.values)]
        encoded = (
            Ragged(word_bytes, offsets_of(self.ends - self.starts))
            .to_binary()
            .dictionary_encode()
        )
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(text: Ragged) -> Words:
    """Split UTF-8 texts into words on ASCII whitespace."""
    is_space = np.concatenate([[True], _is_space(text.values), [True]])
    is_boundary = is_space[1:] != is_space[:-1]
    is_boundary[text.offsets] = True
    starts, ends = (
        np.flatnonzero(is_boundary & ~mask) for mask in (is_space[1:], is_space[:-1])
    )
    return Words(text, starts, ends, np.searchsorted(starts, text.offsets))


def lower_case(text: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_upper = text.values - ord("A") < 26
    return Ragged(text.values | is_upper.view(np.uint8) << 5, text.offsets)


def _is_space(byte_values: np.ndarray) -> np.ndarray:
    return (byte_values == 0x20) | (byte_values - 0x09 <= 0x0D - 0x09)
