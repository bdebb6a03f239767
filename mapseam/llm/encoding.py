"""Tokenize text with a ``tokenizers`` file, encoding each distinct word only once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from mapseam.llm.ragged import Ragged, distinct_pieces, from_binary

T = TypeVar("T")

# Per-worker memory budget for the word cache. Flat arrays fit nearly a million words in it.
_MEMORY_BYTES = 32 << 20
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.large_binary()})
_MAX_CHUNKS = 256
_BETWEEN, _BEFORE = 1, 2
# The Latin, Greek and Cyrillic letters lie below this code point.
_ALPHABETS_END = 0x530
# Edge cases used to check that word-by-word and whole-text encoding produce the same ids.
_PROBE_TEXTS = (
    "It's one of the best,  isn't it?\n\nYes... 12 345, e.g. ΟΔΟΣ e\u0301 \u0301!\r\n\tEnd; ",
    " a:\u00a0 b \u3000c\n d \n.\n",
)


class EncodedDocuments(NamedTuple):
    """Token ids for a batch of documents, and the token offsets where sentences or lines end."""

    ids: Ragged
    sentence_ends: np.ndarray


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def make_cached_loader(
    spark: SparkSession, load: Callable[[bytes], T], path: str
) -> Callable[[], T]:
    """Broadcast a driver-local vocabulary file and return a function that loads it lazily.

    Each worker caches the result of ``load(content)`` for subsequent tasks of the job.
    """
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_or_load() -> T:
        cache = broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = load(cache["content"])
        return cache["loaded"]

    return get_or_load


class WordEncoder:
    """Caching encoder that matches whole-text tokenization, without adding special tokens.

    Texts are split at the tokenizer's own word boundaries, and only uncached words are
    encoded. If probe texts show that the tokenizer depends on context across those
    boundaries, the encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self.largest_id = max(self._tokenizer.get_vocab().values())
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._cuts = _build_word_boundary_table(added_tokens)
        self._spellings = self._letter_spellings(added_tokens)
        letters = "".join(filter(str.isalpha, map(chr, self._spellings)))
        self._is_plain = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch
        self._known = _WORD_CACHE_SCHEMA.empty_table()
        self._spent = 0
        self.cuts_words = True
        probes = [
            *_PROBE_TEXTS,
            *(f"a  {token}\n {token} b{token}." for token in added_tokens),
        ]
        probe_ids = self.encode(pa.array(probes), 0).ids.to_binary().to_pylist()
        self.cuts_words = all(
            ids[:-4] == self._text_ids(text) for ids, text in zip(probe_ids, probes)
        )

    def encode(self, texts: pa.Array, end_id: int) -> EncodedDocuments:
        """Encode each text as little-endian uint32 token ids, followed by ``end_id``."""
        text = from_binary(texts)
        boundary_types = self._cuts.take(
            text.values[:-1].astype(np.uint16) << 8 | text.values[1:]
        )
        is_boundary = boundary_types == _BETWEEN
        is_boundary[:-1] |= boundary_types[1:] == _BEFORE
        words, indices, starts = distinct_pieces(text, is_boundary & self.cuts_words)
        end_token = pa.array([end_id.to_bytes(4, "little")], pa.large_binary())
        id_lookup = pa.concat_arrays([self._word_ids(words), end_token])
        text_ends = indices.offsets[1:]
        lookup_indices = np.insert(indices.values, text_ends, len(words))
        ids = from_binary(id_lookup.take(lookup_indices), "<u4")
        first_byte = text.values[starts]
        prev_byte = text.values[starts - 1]
        is_sentence_start = (first_byte == ord("\n")) | (
            first_byte == ord(" ")
        ) & np.isin(prev_byte, [*b".!?"])
        return EncodedDocuments(
            Ragged(
                ids.values, ids.offsets[indices.offsets + np.arange(len(texts) + 1)]
            ),
            ids.offsets[:-1][np.insert(is_sentence_start, text_ends, False)],
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. The cache keeps the first words seen, since frequent
        words appear early, and resets after enough misses in case the corpus has drifted.
        """
        if self._spent > 8 * _MEMORY_BYTES:
            self._known, self._spent = _WORD_CACHE_SCHEMA.empty_table(), 0
        positions = pc.index_in(self._known["word"], words)
        cached_ids = self._known["ids"].filter(positions.is_valid())
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_ids = [
            self._plain_ids(word) if self._is_plain(word) else self._text_ids(word)
            for word in words.take(misses).to_numpy(zero_copy_only=False)
        ]
        new_entries = pa.table([words.take(misses), new_ids], schema=_WORD_CACHE_SCHEMA)
        self._remember(new_entries)
        all_ids = pa.chunked_array(
            [*cached_ids.chunks, *new_entries["ids"].chunks], pa.large_binary()
        )
        return all_ids.combine_chunks().take(np.argsort(np.concatenate([hits, misses])))

    def _remember(self, new_entries: pa.Table) -> None:
        self._spent += new_entries.nbytes
        if self._spent < _MEMORY_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        if self._known["word"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()

    def _text_ids(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()

    def _plain_ids(self, word: str) -> bytes:
        """Encode an alphabetic word directly with the model, since it is a single pre-token."""
        tokens = self._model.tokenize(word.translate(self._spellings))
        return array("I", [token.id for token in tokens]).tobytes()

    def _letter_spellings(self, added_tokens: list[str]) -> dict[int, str]:
        """Map letters and a leading space to their pre-tokenized forms, if context-independent."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None or any(
            token.strip().isalpha() for token in added_tokens
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        letters = filter(str.isalpha, map(chr, range(_ALPHABETS_END)))
        char_map = {
            ord(c): "".join(pre_tokenize(c))
            for c in letters
            if len(pre_tokenize(c + c)) == 1
        }
        word = "".join(map(chr, char_map))
        char_map[ord(" ")] = pre_tokenize(" a")[-1].removesuffix(pre_tokenize("a")[0])
        probes = (word, f" {word[::-1]}", f" {'a'.join(word)}")
        return (
            char_map
            if all(pre_tokenize(p) == [p.translate(char_map)] for p in probes)
            else {}
        )


def _build_word_boundary_table(added_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of whether text can be split between or before each pair of bytes."""
    visible_ascii = np.arange(0x21, 0x7F)
    letters = [byte for byte in visible_ascii if chr(byte).isalpha()]
    # No non-ASCII whitespace character starts with one of these bytes.
    lead_bytes = [*visible_ascii, *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
    boundaries = np.zeros((256, 256), np.uint8)
    boundaries[np.ix_(visible_ascii, [*b" \n"])] = _BETWEEN
    boundaries[np.ix_(letters, [*b",.!?;:"])] = _BETWEEN
    boundaries[ord(" "), lead_bytes] = _BEFORE
    boundaries[ord(" "), [token.encode()[0] for token in added_tokens]] = 0
    return boundaries.ravel()
