"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

A covering family (Pagh, 2016) is a set of bit masks such that any ``radius`` bits are all
excluded by at least one mask. Two fingerprints within that Hamming distance therefore share a
bucket under some mask, so there are no false negatives. Fingerprints are deduplicated first.
A bucket that is still oversized is split using a covering family over the bits its mask excludes.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from mapseam.frames import aggregate_by, union_all
from mapseam.functions.kernels import component_roots, run_start_mask, rebatch_by_key
from mapseam.llm.documents import row_key, select_texts, join_documents
from mapseam.llm.ragged import Batches, rebatch_by_text_size
from mapseam.operators.graphs import connected_components, relabel
from mapseam.operators.skew import lookup_join
from mapseam.sources.scratch import releasing_scratch, stage, stage_measured

HASH_SEED = 42
# Maximum number of distinct fingerprints in a bucket before it is split.
BUCKET_CAPACITY = 512
# A covering family has 2 ** (radius + 1) - 1 masks, and each split multiplies the mask count.
MAX_RADIUS = 4
_BUCKET = ("mask", "bucket")
_CHUNK_SHINGLES = 1 << 15


@releasing_scratch
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    capacity: int = BUCKET_CAPACITY,
) -> DataFrame:
    """Return ``doc_id, row_key, fingerprint, component_id, is_first`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id``
    is the minimum id in the row's connected component, and ``is_first`` flags the row with that
    id. ``component_id`` is null only if all ids in the component are null. Texts with no words,
    including nulls, have fingerprint 0 and are matched like any other; long texts are not
    truncated. Duplicate rows get the same result. Other columns are only hashed to break ties
    between equal ids. Empty input returns no rows.
    """
    hashed_df = stage(compute_fingerprints(docs, shingle_words))
    edges = find_fingerprint_edges(
        hashed_df.select("fingerprint").distinct(), radius, capacity
    )
    labelled = hashed_df.selectExpr("*", "fingerprint AS family")
    grouped = stage(relabel(labelled, "family", connected_components(edges)))
    min_key = "min(struct(doc_id IS NULL, row_key)).row_key AS first"
    return lookup_join(
        grouped, aggregate_by(grouped, ["family"], min_key), ["family"]
    ).selectExpr(
        *hashed_df.columns,
        "bigint(first.doc_id) AS component_id",
        "row_key = first AS is_first",
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the ``near_duplicate_groups``."""
    canonical_keys = (
        near_duplicate_groups(docs, **options).filter("is_first").select("row_key")
    )
    return join_documents(canonical_keys.distinct(), docs).select("document.*")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute the SimHash of each text and return ``doc_id, row_key, fingerprint``.

    A fingerprint bit is set if it is set in more than half of the text's shingle hashes.
    ASCII letters are lowercased, and each shingle's space-joined words are hashed with XXH64.
    Repeated shingles count each time. A text shorter than ``shingle_words`` is one shingle.
    """

    def add_fingerprints(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            fingerprint_bytes = b"".join(
                _fingerprint(text, shingle_words) for text in texts
            )
            fingerprints = pa.array(np.frombuffer(fingerprint_bytes, "<i8"))
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    df = select_texts(docs, row_key(docs))
    return df.mapInArrow(
        add_fingerprints, df.drop("text").schema.add("fingerprint", "long")
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, radius: int = 3, capacity: int = BUCKET_CAPACITY
) -> DataFrame:
    """Return edges ``a, b`` that give the same components as all pairs within ``radius``.

    The input fingerprints must be distinct. A bucket whose mask excludes n bits holds at most
    2 ** n fingerprints, and every split halves n, so a few splits bring any bucket within capacity.
    """
    if not 0 <= radius <= MAX_RADIUS or capacity < 2**radius:
        raise ValueError(
            f"the radius must be 0 to {MAX_RADIUS}, and 2 ** radius fit in a bucket"
        )
    pending = fingerprints.selectExpr("fingerprint", "0L AS mask")
    masks = [0]
    edge_dfs = []
    while masks:
        refined_masks = broadcast(
            _finer_masks(fingerprints.sparkSession, masks, radius)
        )
        lsh_df = stage(pending).join(refined_masks, "mask")
        lsh_df = lsh_df.selectExpr(
            "fingerprint", "finer AS mask", "fingerprint & finer AS bucket"
        )
        if edge_dfs:
            # Deduplicate, since different masks can be refined to the same mask.
            lsh_df = lsh_df.distinct()
        bucket_sizes = lsh_df.groupBy(*_BUCKET).count().filter(f"count > {capacity}")
        oversized, masks = stage_measured(bucket_sizes, "collect_set(mask)")
        within_capacity = lsh_df.join(oversized, list(_BUCKET), "left_anti")
        buckets = within_capacity.repartition(*_BUCKET).sortWithinPartitions(*_BUCKET)
        edge_dfs.append(
            buckets.mapInArrow(partial(_link_buckets, radius=radius), "a long, b long")
        )
        pending = lsh_df.join(oversized, list(_BUCKET), "left_semi").drop("bucket")
    return union_all(edge_dfs).distinct()


def covering_masks(bits: int, radius: int) -> list[int]:
    """Return submasks of ``bits`` such that any ``radius`` set bits are all excluded by one mask.

    Each bit is assigned a non-zero binary vector of length ``radius + 1``. Each such vector also
    defines a mask of the bits whose dot product with it is odd. For any ``radius`` vectors, some
    non-zero vector is orthogonal to all of them over GF(2).
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bit_positions = [pos for pos in range(64) if bits >> pos & 1]
    return [
        sum(
            ((vectors[i % len(vectors)] & mask_vector).bit_count() & 1) << pos
            for i, pos in enumerate(bit_positions)
        )
        for mask_vector in vectors
    ]


def _finer_masks(spark: SparkSession, masks: list[int], radius: int) -> DataFrame:
    pairs = {
        (mask % 2**64, (mask | extra_bits) % 2**64)
        for mask in masks
        for extra_bits in covering_masks(~mask, radius)
    }
    signed = np.array(sorted(pairs), np.uint64).view(np.int64)
    return spark.createDataFrame(
        pa.table({"mask": signed[:, 0], "finer": signed[:, 1]})
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _CHUNK_SHINGLES), "<u8")):
        bits = np.unpackbits(chunk.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(chunk)
    return np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes()


def _link_buckets(batches: Batches, radius: int) -> Batches:
    """Compare fingerprints within each sorted bucket and yield at most one edge per row."""
    for batch in rebatch_by_key(batches, _BUCKET, 10_000):
        fingerprints = batch["fingerprint"].to_numpy()
        bits = fingerprints.view(np.uint64)
        is_boundary = np.r_[
            run_start_mask(*(batch[key].to_numpy() for key in _BUCKET)), True
        ]
        roots = row_idx = np.arange(len(fingerprints))
        offset = 1
        while len(row_idx := row_idx[~is_boundary[row_idx + offset]]):
            matches = row_idx[
                np.bitwise_count(bits[row_idx] ^ bits[row_idx + offset]) <= radius
            ]
            matches = matches[roots[matches] != roots[matches + offset]]
            if len(matches):
                roots = component_roots(
                    len(roots), roots[matches], roots[matches + offset]
                )[roots]
            offset += 1
        non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"a": fingerprints[non_root], "b": fingerprints[roots[non_root]]}
        )
