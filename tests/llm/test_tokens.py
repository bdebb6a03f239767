"""Test token IDs, token files and token counts against the tokenizer libraries."""

import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from mapseam.llm import encoding, reports, token_files
from mapseam.llm.encoding import WordEncoder, resolve_tokenizer_path
from mapseam.llm.token_counts import PieceCounter, count_tokens
from tests.llm.corpora import odd_rows, prose

TEXT_FRAGMENTS = [
    *"    \n\n\t\r\x0b\x00\x1c\x85  　▁﻿�,.!?;:'<|>_-=́éÉΣß漢😀07aAs",
    *[
        "the",
        "ing",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        "<0x41>",
        ";\r",
    ],
]


def generate_garbled_texts():
    """Generate deliberately garbled synthetic texts for fuzz testing."""
    rng = random.Random(8)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(6000)
    ]
    european = [chr(code) for code in range(0x530) if chr(code).isalpha()]
    texts += [
        f"{letter} {''.join(rng.choices(european, k=3))}{letter}" for letter in european
    ]
    alphabets = ("a", " ", "=-", "ab", "etaoin", "漢")
    return texts + ["".join(rng.choices(letters, k=900)) for letters in alphabets]


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def numbers(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


@pytest.mark.parametrize("name", [reports.STORAGE_TOKENIZER, reports.PACKING_TOKENIZER])
@pytest.mark.parametrize("looks_across_words", [False, True])
def test_word_encoder_matches_full_text_encoding(name, looks_across_words):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    if looks_across_words:
        tokenizer.normalizer = normalizers.Prepend("x")
    texts = generate_garbled_texts()
    encoder = WordEncoder(tokenizer.to_str().encode())
    assert encoder.cuts_words != looks_across_words
    encoded = encoder.encode(pa.array(texts), 1)
    actual = [numbers(ids) for ids in encoded.ids.to_binary().to_pylist()]
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


@pytest.mark.parametrize("width", [1, 3, 8, 15, 16, 17, 21, 32])
def test_bit_packing_round_trips_from_any_offset(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 77, np.uint32)
    packed = token_files.pack_bits(ids, width)
    assert len(packed) == -(-77 * width // 8)
    assert int.from_bytes(packed, "little") == sum(
        int(x) << n * width for n, x in enumerate(ids)
    )
    for start, stop in ((0, 77), (0, 0), (5, 6), (8, 16), (13, 70), (76, 77)):
        assert np.array_equal(
            token_files.unpack_bits(packed, width, start, stop), ids[start:stop]
        )


def test_edge_case_rows_round_trip_across_shards_and_blocks(spark, odd_docs, output):
    path = resolve_tokenizer_path(reports.STORAGE_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    token_files.write_tokens(odd_docs, output, path, 1, shard_bytes=900, block_ids=100)
    rows = sorted(
        token_files.read_documents(spark, output).collect(), key=lambda row: row.start
    )
    assert Counter((row.doc_id, *numbers(row.ids)) for row in rows) == Counter(
        (doc.doc_id, *reference_token_ids(tokenizer, doc.text)) for doc in odd_rows()
    )
    keys = [row.doc_id for row in rows]
    assert keys == sorted(keys, key=lambda key: (key is None, key))
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    stream = numbers(b"".join(row.ids for row in rows))
    for start, stop in (
        (3, 4),
        (150, 1333),
        (len(stream) - 2, len(stream) + 9),
        (10**9, 10**10),
    ):
        parts = sorted(token_files.read_range(spark, output, start, stop).collect())
        assert numbers(b"".join(part.ids for part in parts)) == stream[start:stop]


def test_output_report_checksums_match_reference(spark, corpus_dir, corpus):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(reports.STORAGE_TOKENIZER))
    expected, start = [], 0
    for key in sorted(corpus):
        ids = reference_token_ids(tokenizer, corpus[key]["text"])
        expected.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert (
        sorted(map(tuple, reports.token_output(spark, corpus_dir).collect()))
        == expected
    )


def test_piece_counter_matches_sentencepiece():
    path = resolve_tokenizer_path(reports.COUNTING_MODEL)
    texts = generate_garbled_texts()
    expected = list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    counter = PieceCounter(Path(path).read_bytes())
    assert counter.count(texts).tolist() == expected
    assert counter.count(["", ""]).tolist() == [0, 0]


def test_edge_case_and_corpus_counts_match_sentencepiece(
    spark, odd_docs, corpus_dir, corpus
):
    path = resolve_tokenizer_path(reports.COUNTING_MODEL)
    tokenizer = SentencePieceProcessor(model_file=path)

    def get_counts(key, text):
        return key, len((text or "").encode()), len(tokenizer.encode(text or ""))

    actual = count_tokens(odd_docs, path).collect()
    assert Counter(map(tuple, actual)) == Counter(
        get_counts(*doc[:2]) for doc in odd_rows()
    )
    expected = [get_counts(key, row["text"]) for key, row in corpus.items()]
    actual = reports.token_counts(spark, corpus_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (*row, row[2] > 4096) for row in expected
    )


def test_empty_input_produces_no_tokens(spark, no_docs, output):
    token_files.write_tokens(
        no_docs, output, resolve_tokenizer_path(reports.STORAGE_TOKENIZER), 1
    )
    assert token_files.read_documents(spark, output).collect() == []
    assert (
        count_tokens(no_docs, resolve_tokenizer_path(reports.COUNTING_MODEL)).collect()
        == []
    )


@pytest.mark.parametrize("memory_bytes", [0, 5000, 10**6])
def test_token_ids_are_independent_of_word_cache(monkeypatch, memory_bytes):
    monkeypatch.setattr(encoding, "_MEMORY_BYTES", memory_bytes)
    monkeypatch.setattr(encoding, "_MAX_CHUNKS", 3)
    path = resolve_tokenizer_path(reports.PACKING_TOKENIZER)
    encoder = WordEncoder(Path(path).read_bytes())
    tokenizer = Tokenizer.from_file(path)
    for text in ["", *(prose(seed % 40, 80) for seed in range(60)), ""]:
        actual = encoder.encode(pa.array([text]), 1).ids.values.tolist()
        assert actual == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert encoder._known.nbytes <= memory_bytes
