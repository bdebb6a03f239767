"""Bit-packed storage for token ids, using the minimum bit width that fits the vocabulary.

A token directory contains two Parquet tables, so it works on any storage Spark can write
to and a failed task never leaves a partial file:

``blocks``
    One file per shard and one row per block of complete documents. ``packed`` holds ``count``
    ids of ``width`` bits, least significant bit first; ``first`` is the block's offset
    in its shard. ``doc_ids`` and ``doc_offsets`` mark the document boundaries.
``index``
    The ``start`` and ``count`` of each shard in the global token stream. Written last.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from mapseam.frames import aggregate_by
from mapseam.llm.encoding import WordEncoder, make_cached_loader
from mapseam.llm.ordering import MAX_SHARDS, SHARD_BYTES, ordered_shards
from mapseam.llm.ragged import Batches, Ragged, rebatch_by_text_size

BLOCK_IDS = 1 << 16
_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "first": pa.int64(),
        "count": pa.int64(),
        "width": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
        "packed": pa.binary(),
    }
)
# Small row groups let readers skip unneeded blocks and keep their memory usage bounded.
_FILE_OPTIONS = {"parquet.block.size": 16 << 20, "parquet.enable.dictionary": False}


def write_tokens(
    docs: DataFrame,
    token_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
    block_ids: int = BLOCK_IDS,
    max_shards: int = MAX_SHARDS,
) -> None:
    """Tokenize each row, append ``end_id``, and write to a new directory in ``doc_id`` order.

    Null or empty text encodes to just ``end_id``. Null document ids sort last. Rows with duplicate
    ids are all written, ordered by text hash. A long document produces an oversized block.
    Other columns are ignored, and empty input produces a directory that reads back as empty.
    One file is written per shard from ``ordered_shards``; shard size does not affect read results.
    """
    spark = docs.sparkSession
    encoder = make_cached_loader(spark, WordEncoder, tokenizer_path)
    pack_shard = partial(
        _pack_shard, encoder=encoder, end_id=end_id, block_ids=block_ids
    )
    shards = ordered_shards(docs, "doc_id", shard_bytes, max_shards)
    blocks = shards.mapInArrow(pack_shard, from_arrow_schema(_BLOCK_SCHEMA))
    blocks.write.options(**_FILE_OPTIONS).parquet(
        f"{token_dir}/blocks", compression="none"
    )
    # The shard count is bounded, so the running total can be computed in a single partition.
    shard_sizes = aggregate_by(
        _read_blocks(spark, token_dir), ["shard"], "sum(count) AS count"
    )
    index = shard_sizes.selectExpr(
        "*", "sum(count) OVER (ORDER BY shard) - count AS start"
    )
    index.write.parquet(f"{token_dir}/index")


def read_documents(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` per document; ids are little-endian 32-bit integers."""
    blocks = _with_stream_offsets(
        _read_blocks(spark, token_dir), spark.read.parquet(f"{token_dir}/index")
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return blocks.mapInArrow(_unpack_documents, schema)


def read_range(spark: SparkSession, token_dir: str, start: int, stop: int) -> DataFrame:
    """Read the tokens at offsets ``[start, stop)`` as one ``start, ids`` row per overlapping block.

    Other shards are pruned using file statistics, and only the requested ids are unpacked.
    """
    overlap_condition = f"greatest(start, {start}) < least(start + count, {stop})"
    index = spark.read.parquet(f"{token_dir}/index").where(overlap_condition)
    shard_filter = col("shard").between(
        *index.selectExpr("min(shard)", "max(shard)").first()
    )

    def unpack_range(batches: Batches) -> Batches:
        for block in (row for batch in batches for row in batch.to_pylist()):
            local_start = max(start - block["start"], 0)
            local_stop = min(stop - block["start"], block["count"])
            ids = unpack_bits(
                block["packed"], block["width"], local_start, local_stop
            ).tobytes()
            yield pa.record_batch(
                {"start": [block["start"] + local_start], "ids": [ids]}
            )

    blocks = _with_stream_offsets(
        _read_blocks(spark, token_dir).where(shard_filter), index
    ).where(overlap_condition)
    return blocks.mapInArrow(unpack_range, "start long, ids binary")


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Bit-pack integers below ``2 ** width``. Each group of eight occupies ``width`` bytes."""
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.ravel()[: len(ids)] = ids
    packed = np.zeros((len(lanes), width), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * width, 8)
        shifted = lanes[:, lane] << shift
        for byte in range(-(-(shift + width) // 8)):
            packed[:, byte_offset + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: -(-len(ids) * width // 8)]


def unpack_bits(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Unpack the integers at positions ``[start, stop)``, reading only the bytes needed."""
    first_group = start // 8
    num_groups = -(-stop // 8) - start // 8
    data = packed[first_group * width : (first_group + num_groups) * width].ljust(
        (num_groups + 1) * width + 8, b"\0"
    )
    lanes = np.empty((num_groups, 8), "<u4")
    for lane in range(8):
        byte_offset, shift = divmod(lane * width, 8)
        lanes[:, lane] = (
            np.ndarray(num_groups, "<u8", data, byte_offset, (width,)) >> shift
            & (1 << width) - 1
        )
    return lanes.ravel()[start - 8 * first_group : stop - 8 * first_group]


def _read_blocks(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(
        f"{token_dir}/blocks"
    )


def _with_stream_offsets(blocks: DataFrame, index: DataFrame) -> DataFrame:
    """Add each block's global ``start`` offset. The broadcast index has at most ``MAX_SHARDS`` rows."""
    joined = blocks.join(broadcast(index.select("shard", "start")), "shard")
    return joined.withColumn("start", expr("start + first"))


def _pack_shard(
    batches: Batches, encoder: Callable[[], WordEncoder], end_id: int, block_ids: int
) -> Batches:
    shard_offset = 0
    for batch in rebatch_by_text_size(batches):
        width = max(encoder().largest_id, end_id, 1).bit_length()
        ids, offsets = encoder().encode(batch["text"], end_id).ids
        block_starts = np.flatnonzero(np.diff(offsets[:-1] // block_ids, prepend=-1))
        blocks = [
            {
                "shard": batch["shard"][0],
                "first": shard_offset + offsets[start],
                "count": offsets[stop] - offsets[start],
                "width": width,
                "doc_ids": batch["doc_id"][start:stop].to_pylist(),
                "doc_offsets": offsets[start : stop + 1] - offsets[start],
                "packed": pack_bits(ids[offsets[start] : offsets[stop]], width),
            }
            for start, stop in zip(block_starts, [*block_starts[1:], len(batch)])
        ]
        shard_offset += len(ids)
        yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)


def _unpack_documents(batches: Batches) -> Batches:
    for batch in batches:
        for i in range(len(batch)):
            (block,) = batch.slice(i, 1).to_pylist()
            offsets = np.array(block["doc_offsets"])
            ids = unpack_bits(block["packed"], block["width"], 0, block["count"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": block["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": Ragged(ids, offsets).to_binary(),
                }
            )
