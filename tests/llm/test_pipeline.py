"""Test that every pipeline stage takes effect, using synthetic, edge-case and empty inputs."""

from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from mapseam.llm.encoding import resolve_tokenizer_path
from mapseam.llm.reports import PACKING_TOKENIZER
from mapseam.sources.scratch import stage
from tests.llm.corpora import Doc, odd_rows, prose, to_docs, to_frame, split_words


def run_all_stages(spark, docs):
    results = []
    for _, step in corpus_pipeline.STAGES:
        results.append(docs := stage(step(spark, docs, "")))
    return *map(to_docs, results[:-1]), results[-1].collect()


def unpack_documents(pieces):
    """Return the ID and decoded text of each packed document."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    ids = defaultdict(list)
    for row in sorted(pieces, key=lambda row: row.start):
        ids[row.doc_id, row.doc_order] += np.frombuffer(row.ids, "<u4").tolist()
    return [
        (key, tokenizer.decode(token_ids[:-1], False))
        for (key, _), token_ids in ids.items()
    ]


def test_stages_handle_synthetic_and_edge_case_rows(spark):
    clean = [Doc(n, prose(n, 400), source=f"site{n % 3}") for n in range(100, 130)]
    duplicates = [
        Doc(200, clean[0].text),
        Doc(201, clean[1].text.lower().replace("\n", " ")),
    ]
    # The corrupted text and the password are synthetic test data.
    corrupted = Doc(202, prose(202, 90).replace(" ", "### "))
    secret_doc = Doc(
        203, f"{prose(203, 90)} password=9f8e7d6c5b4a39281706 {prose(204, 90)}"
    )
    rows = [*odd_rows(), *clean, *duplicates, corrupted, secret_doc]
    filtered, deduplicated, scrubbed, mixed, pieces = run_all_stages(
        spark, to_frame(spark, rows)
    )

    assert {*clean, *duplicates, secret_doc} <= set(
        filtered
    ) and corrupted not in filtered
    assert all(len(split_words(doc.text)) >= 10 for doc in filtered)
    assert {doc.doc_id for doc in Counter(filtered) - Counter(deduplicated)} == {
        7,
        9,
        200,
        201,
    }
    redacted = secret_doc._replace(text=f"{prose(203, 90)} [REDACTED] {prose(204, 90)}")
    assert set(scrubbed) ^ set(deduplicated) == {secret_doc, redacted}
    before, after = (
        sum(len(split_words(doc.text)) for doc in docs) for docs in (scrubbed, mixed)
    )
    assert abs(before - after) <= len({doc.source for doc in scrubbed})
    assert max(Counter(mixed).values()) == 3
    assert Counter(unpack_documents(pieces)) == Counter(doc[:2] for doc in mixed)


def test_pack_stage_handles_unfiltered_edge_case_rows(spark, odd_docs):
    pieces = corpus_pipeline.pack(spark, odd_docs, "").collect()
    assert Counter(unpack_documents(pieces)) == Counter(
        (doc.doc_id, doc.text or "") for doc in odd_rows()
    )


def test_all_stages_handle_empty_input(spark, no_docs):
    assert run_all_stages(spark, no_docs) == ([],) * 5


def test_end_to_end_run_removes_known_secrets(spark, data_root):
    texts = unpack_documents(
        corpus_pipeline.run(spark, str(data_root / "sf0.001")).collect()
    )
    assert len(texts) > 100
    assert not any("password=" in text or "AKIA" in text for _, text in texts)
