"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All stages except the last preserve their input columns. Every stage handles null ids, texts
and sources, duplicate rows and empty tables, as documented by its underlying operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapseam.llm.documents import read_table
from mapseam.llm.encoding import resolve_tokenizer_path
from mapseam.llm.mixing import apply_mix, plan_mix
from mapseam.llm.packing import pack_sequences
from mapseam.llm.quality import drop_low_quality
from mapseam.llm.reports import END_ID, PACKING_TOKENIZER, SOURCE_WEIGHTS
from mapseam.llm.secret_model import labelled_samples, train_secret_model
from mapseam.llm.secret_scan import redact_secrets
from mapseam.llm.simhash import drop_near_duplicates
from mapseam.sources.scratch import releasing_scratch, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate texts, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, preserving all rows and any secret-free texts."""
    return redact_secrets(docs, train_secret_model(labelled_samples(docs)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so each source has its target share of the word count.

    Upsampled copies keep their original id. Documents with no words are dropped.
    """
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows and pack them into sequences. Null text encodes as just the end token.

    Each copy of a document gets its own ``doc_order``, so that the copies do not
    end up adjacent.
    """
    packed_df = pack_sequences(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID, order_by=None
    )
    return packed_df.selectExpr("*", "crc32(ids) AS ids_crc32")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("sequence_packing", pack),
]


@releasing_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging intermediate Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage_fn) = STAGES
    for _, stage_fn in intermediate_stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return final_stage_fn(spark, docs, sf_dir)
