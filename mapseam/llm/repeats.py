"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

No single machine holds a suffix array of the whole corpus. Texts are split into spans keyed
by an anchor, so that identical windows are shuffled to the same task:

1. Shuffle only the anchors. A span whose anchor occurs once cannot contain a duplicate.
2. Extract the remaining candidate spans and deduplicate them during the shuffle, keeping
   the earliest. If an anchor is still skewed, each task sorts its local spans and emits
   only the first occurrence of each window, re-keyed by a longer anchor.
3. In each task, sort the suffixes of the spans one block at a time. Identical windows are
   adjacent in that order, and the first occurrence of each is emitted.
4. Mark all other windows in the candidate spans from step 2 as duplicates.

Hashes are used only to partition the spans. Windows are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from mapseam.frames import aggregate_by, union_all
from mapseam.functions.kernels import run_start_mask, rebatch_by_key
from mapseam.llm.anchors import AnchorSpans, find_anchor_spans
from mapseam.llm.documents import select_texts, total_order_keys
from mapseam.llm.ragged import (
    Batches,
    Ragged,
    from_binary,
    offsets_of,
    concat_ranges,
    rebatch_by_text_size,
)
from mapseam.llm.suffix_sort import sliding_byte_view, sorted_buckets
from mapseam.sources.scratch import releasing_scratch, stage, stage_measured

# Skew threshold: maximum bytes of distinct spans per anchor before re-keying by longer anchors.
ANCHOR_CAPACITY = 1 << 18
# Block size, in spans and in bytes, for extraction and sorting within a task.
_BLOCK_STRETCHES, _BLOCK_BYTES = 5000, 1 << 20
# Composite key that identifies a text and defines the sort order.
_TEXT_KEY_COLUMNS = ["doc", "variant"]
# A span is a range of window start positions packed into one long: start * 2 ** 32 + stop.
_SPANS_SCHEMA = "doc long, variant long, span long"
_SPAN_TEXT_SCHEMA = "doc long, variant long, start long, text binary"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_repeats(
    docs: DataFrame, length: int = 100, anchor_capacity: int = ANCHOR_CAPACITY
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id, n_bytes, removed, kept`` for each row.

    Operates on the UTF-8 bytes of the full text. A byte is removed if it lies in a window of
    ``length`` bytes that also occurs earlier, either in a document with a smaller id or at a
    smaller offset in the same one. Windows may overlap, never cross documents, and are matched
    against the original input. ``removed`` lists the maximal removed ranges as ``start, end``.
    ``kept`` holds the remaining bytes; a range boundary may split a multi-byte character.

    Null text is treated as empty, and null ids sort last. Different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document, but each gets an
    output row. Other columns are ignored, and empty input returns no rows.
    """
    if length < 8:
        raise ValueError("a repeat must be at least 8 bytes long")
    rows = (
        select_texts(docs)
        .selectExpr("*", *total_order_keys("doc_id"))
        .toDF("doc_id", "text", *_TEXT_KEY_COLUMNS)
    )
    duplicate_ranges_df = _find_duplicate_ranges(
        rows.drop("doc_id"), length, anchor_capacity
    )
    annotated_df = rows.join(duplicate_ranges_df, _TEXT_KEY_COLUMNS, "left").selectExpr(
        "doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        "coalesce(removed, array()) AS removed",
        "text",
    )
    return annotated_df.mapInArrow(
        _remove_byte_ranges, annotated_df.drop("text").schema.add("kept", "binary")
    )


@releasing_scratch
def _find_duplicate_ranges(rows: DataFrame, length: int, capacity: int) -> DataFrame:
    """Return ``doc, variant, removed`` for the texts that have duplicate ranges to remove."""
    anchor_bytes = 8 * max(length // 24, 1)
    with _eager_shuffle_cleanup(rows.sparkSession):
        candidates_df = _find_candidate_spans(rows, length, anchor_bytes)
        source_df = rows.join(candidates_df, _TEXT_KEY_COLUMNS).selectExpr(
            "*", "0L AS start"
        )
        first_seen_df = _collect_spans(
            _find_first_occurrence_spans(source_df, length, anchor_bytes, capacity),
            "firsts",
        )
    spans_df = candidates_df.join(first_seen_df, _TEXT_KEY_COLUMNS, "left").selectExpr(
        *_TEXT_KEY_COLUMNS, "suspects || coalesce(firsts, array()) AS spans"
    )
    schema = "doc long, variant long, removed array<struct<start: long, end: long>>"
    return spans_df.mapInArrow(
        partial(_subtract_first_occurrences, length=length), schema
    )


def _find_candidate_spans(rows: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Return, for each text, the spans whose anchor occurs more than once in the corpus."""
    list_anchors = partial(_list_anchors, length=length, anchor_bytes=anchor_bytes)
    anchors_df = rows.mapInArrow(
        list_anchors, f"{_SPANS_SCHEMA}, anchor long, recurs boolean"
    )
    anchor_counts_df = aggregate_by(
        anchors_df, ["anchor"], "sum(IF(recurs, 2, 1)) AS uses"
    )
    repeated_anchors_df = stage(anchor_counts_df.filter("uses > 1").select("anchor"))
    return stage(
        _collect_spans(
            anchors_df.join(repeated_anchors_df, "anchor", "left_semi"), "suspects"
        )
    )


def _find_first_occurrence_spans(
    source_df: DataFrame, length: int, anchor_bytes: int, capacity: int
) -> DataFrame:
    """Return the spans of candidate windows that are the first occurrence of their content."""
    extract_spans = partial(
        _extract_span_texts, length=length, anchor_bytes=anchor_bytes
    )
    extracted_df = source_df.mapInArrow(
        extract_spans, f"{_SPAN_TEXT_SCHEMA}, anchor long"
    )
    earliest_df = aggregate_by(
        extracted_df, ["anchor", "text"], "min(struct(doc, variant, start)) AS place"
    )
    spans_df = stage(earliest_df.select("anchor", "text", "place.*"))
    anchor_sizes_df = aggregate_by(spans_df, ["anchor"], "sum(length(text)) AS bytes")
    skewed_anchors_df, skewed_count = stage_measured(
        anchor_sizes_df.filter(f"bytes > {capacity}").select("anchor")
    )
    results = []
    # A window-length anchor identifies a single window, which has already been deduplicated.
    if skewed_count and anchor_bytes < length:
        skewed_df = spans_df.join(skewed_anchors_df, "anchor", "left_semi")
        skewed_df = skewed_df.mapInArrow(
            partial(_deduplicate_within_blocks, length=length), _SPAN_TEXT_SCHEMA
        )
        results.append(
            _find_first_occurrence_spans(
                skewed_df, length, length - (length - anchor_bytes) // 8, capacity
            )
        )
        spans_df = spans_df.join(skewed_anchors_df, "anchor", "left_anti")
    sorted_df = spans_df.repartition("anchor").sortWithinPartitions("anchor")
    results.append(
        stage(
            sorted_df.mapInArrow(
                partial(_deduplicate_sorted_spans, length=length), _SPANS_SCHEMA
            )
        )
    )
    return union_all(results)


def _collect_spans(spans_df: DataFrame, output_col: str) -> DataFrame:
    """Collect each text's spans into an array.

    Repartitions first: the spans are spread across partitions, so map-side combining would not help.
    """
    partitioned_df = spans_df.select(*_TEXT_KEY_COLUMNS, "span").repartition(
        *_TEXT_KEY_COLUMNS
    )
    return aggregate_by(
        partitioned_df, _TEXT_KEY_COLUMNS, f"collect_set(span) AS {output_col}"
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete each step's shuffle files as soon as its output is staged."""
    original_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, original_value)


def _list_anchors(batches: Batches, length: int, anchor_bytes: int) -> Batches:
    for batch in rebatch_by_text_size(batches):
        spans = find_anchor_spans(from_binary(batch["text"]), length, anchor_bytes)
        packed_spans = spans.start << 32 | spans.stop
        yield _batch_with_text_keys(
            batch,
            spans.owner,
            span=packed_spans,
            anchor=spans.anchor,
            recurs=spans.recurs,
        )


def _extract_span_texts(batches: Batches, length: int, anchor_bytes: int) -> Batches:
    """Extract the bytes of each span in ``suspects``, or of all spans if that column is absent."""
    for batch in rebatch_by_text_size(batches):
        spans = find_anchor_spans(from_binary(batch["text"]), length, anchor_bytes)
        if "suspects" in batch.schema.names:
            row_indices = pc.list_parent_indices(batch["suspects"]).to_numpy()
            candidate_keys = (
                row_indices << 32 | batch["suspects"].flatten().to_numpy() >> 32
            )
            candidate_indices = np.searchsorted(
                spans.owner << 32 | spans.start, candidate_keys
            )
            spans = AnchorSpans(*(column[candidate_indices] for column in spans))
        # Extract in blocks: spans overlap, so their total size can be many times that of the text.
        for offset in range(0, len(spans.owner), _BLOCK_STRETCHES):
            block = AnchorSpans(
                *(column[offset : offset + _BLOCK_STRETCHES] for column in spans)
            )
            span_batch = _slice_texts(
                batch, block.owner, block.start, block.stop + length - 1
            )
            yield span_batch.append_column("anchor", pa.array(block.anchor))


def _deduplicate_within_blocks(batches: Batches, length: int) -> Batches:
    """Trim spans, in any order, to the windows that are first occurrences within their block."""
    for batch in rebatch_by_text_size(batches, _BLOCK_BYTES):
        block, row_indices, start, stop = _find_first_windows(batch, length)
        yield _slice_texts(block, row_indices, start, stop + length - 1)


def _deduplicate_sorted_spans(batches: Batches, length: int) -> Batches:
    """Yield the spans of first-occurrence windows. The input must be sorted by anchor."""
    for table in rebatch_by_key(batches, ["anchor"], _BLOCK_STRETCHES):
        block, row_indices, start, stop = _find_first_windows(
            pa.concat_batches(table.to_batches()), length
        )
        base_offsets = block["start"].to_numpy()[row_indices]
        yield _batch_with_text_keys(
            block,
            row_indices,
            span=(base_offsets + start) << 32 | (base_offsets + stop),
        )


def _find_first_windows(
    span_batch: pa.RecordBatch, length: int
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted batch and the row, start and stop of each range of first-occurrence windows."""
    block = span_batch.sort_by(
        [(key, "ascending") for key in (*_TEXT_KEY_COLUMNS, "start")]
    )
    text = from_binary(block["text"])
    starts = concat_ranges(text.offsets[:-1], np.diff(text.offsets) - length + 1)
    windows = sliding_byte_view(text.values, f"S{length}")
    is_first = np.zeros(len(text.values), bool)
    for suffixes in sorted_buckets(text.values, starts):
        group_starts = np.flatnonzero(run_start_mask(windows[suffixes]))
        is_first[np.minimum.reduceat(suffixes, group_starts)] = True
    start, stop = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    row_indices = text.owners(start)
    return (
        block,
        row_indices,
        start - text.offsets[row_indices],
        stop - text.offsets[row_indices],
    )


def _slice_texts(
    batch: pa.RecordBatch, row_indices: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    """Extract byte ranges from the given rows, each with its text key and offset in the document."""
    text = from_binary(batch["text"])
    content = text.values[concat_ranges(text.offsets[row_indices] + start, end - start)]
    slices = Ragged(content, offsets_of(end - start)).to_binary()
    return _batch_with_text_keys(
        batch,
        row_indices,
        start=batch["start"].to_numpy()[row_indices] + start,
        text=slices,
    )


def _subtract_first_occurrences(batches: Batches, length: int) -> Batches:
    """Yield the byte ranges covered by candidate windows that are not first occurrences.

    First-occurrence spans are contained in the candidate spans, so a window is a duplicate
    if an odd number of span endpoints lie at or before it.
    """
    for batch in filter(len, batches):
        row_prefixes = pc.list_parent_indices(batch["spans"]).to_numpy() << 32
        spans = batch["spans"].flatten().to_numpy()
        endpoints = np.r_[row_prefixes | spans >> 32, row_prefixes | spans & 0xFFFFFFFF]
        endpoints, counts = np.unique(endpoints, return_counts=True)
        start, stop = endpoints[counts % 2 == 1].reshape(-1, 2).T
        if not len(start):
            continue
        end = stop + length - 1
        has_gap = start[1:] > end[:-1]
        start = start[np.r_[True, has_gap]]
        end = end[np.r_[has_gap, True]]
        row_indices, first_indices = np.unique(start >> 32, return_index=True)
        ranges = pa.StructArray.from_arrays(
            [start & 0xFFFFFFFF, end & 0xFFFFFFFF], ["start", "end"]
        )
        offsets = np.r_[first_indices, len(ranges)].astype(np.int32)
        yield _batch_with_text_keys(
            batch, row_indices, removed=pa.ListArray.from_arrays(offsets, ranges)
        )


def _remove_byte_ranges(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        text = from_binary(batch["text"])
        row_indices = pc.list_parent_indices(batch["removed"]).to_numpy()
        fields = batch["removed"].flatten().flatten()
        start, end = (text.offsets[row_indices] + field.to_numpy() for field in fields)
        run_lengths = np.diff(
            np.c_[start, end].ravel(), prepend=0, append=len(text.values)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        cumulative_removed = offsets_of(end - start)[
            np.searchsorted(row_indices, np.arange(len(batch) + 1))
        ]
        deduplicated_text = Ragged(
            text.values[keep_mask], text.offsets - cumulative_removed
        ).to_binary()
        yield batch.drop_columns("text").append_column("kept", deduplicated_text)


def _batch_with_text_keys(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns: object
) -> pa.RecordBatch:
    """Build a batch from ``columns`` and the text key columns of the source rows at ``row_indices``."""
    return pa.record_batch(
        {key: batch[key].take(row_indices) for key in _TEXT_KEY_COLUMNS} | columns
    )
