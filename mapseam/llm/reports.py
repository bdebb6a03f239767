"""Reports that run each operator on a full table in a data directory with production settings.

Each report has one flat row per document, chunk or search result. Texts and token ids are
reduced to checksums so that two runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapseam.llm.documents import WORD, read_table
from mapseam.llm.encoding import resolve_tokenizer_path
from mapseam.llm.infilling import arrange_for_infilling, restore_texts
from mapseam.llm.language import identify_languages, train_profiles
from mapseam.llm.likelihood import score_texts, train_language_model
from mapseam.llm.mixing import plan_mix
from mapseam.llm.packing import pack_sequences
from mapseam.llm.periodic_runs import find_periodic_runs
from mapseam.llm.quality import assess_quality
from mapseam.llm.repeats import remove_repeats
from mapseam.llm.secret_model import labelled_samples, train_secret_model
from mapseam.llm.secret_scan import PATTERNS, RANDOM, find_secrets
from mapseam.llm.simhash import near_duplicate_groups
from mapseam.llm.token_counts import count_tokens
from mapseam.llm.token_files import read_documents, write_tokens
from mapseam.llm.vector_search import (
    build_approximation_file,
    quantise,
    top_inner_products,
)
from mapseam.sources.scratch import releasing_scratch, scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
END_ID = 1
TOKEN_LIMIT = 4096
COUNTING_MODEL = SCORING_VOCABULARY = "piece_bpe_32k.model"
STORAGE_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"

# DuckDB SQL equivalent of ``exact_top_k`` for vectors of the same dimension.
EXACT_TOP_K_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 100 = 0 AND v.vec_id != q.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""

# DuckDB SQL equivalent of ``fill_in_middle`` for documents with non-null ids.
FILL_IN_MIDDLE_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
           len(units) AS n,
           [('0x' || sha256('42:' || doc_id)[8 * i + 1:8 * i + 8])::BIGINT FOR i IN range(4)] AS h
    FROM documents
), parted AS (
    SELECT doc_id, whole, n,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(units[1:low], ''), '') AS head,
           coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(units[high + 1:n], ''), '') AS tail,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       CASE WHEN form != 'plain' THEN length(head) END AS prefix_chars,
       CASE WHEN form != 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parted
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on a 75% training split."""
    docs = read_table(spark, data_dir)
    holdout_expr = "crc32(string(doc_id)) % 4 <=> 2"
    profiles = train_profiles(docs.filter(f"NOT ({holdout_expr})"))
    predictions = identify_languages(docs, profiles)
    return predictions.selectExpr(
        "doc_id", f"{holdout_expr} AS held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled per document for a mix the same size as the corpus."""
    docs = read_table(spark, data_dir).select("doc_id", "source", "text")
    plan = plan_mix(docs, SOURCE_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base counts, filter result and probability of good quality."""
    quality_df = assess_quality(read_table(spark, data_dir).select("doc_id", "text"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "p_good")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a regex match hash."""
    docs = read_table(spark, data_dir)
    secrets_df = find_secrets(docs, train_secret_model(labelled_samples(docs)))

    def build_count_expr(kind: str) -> str:
        return f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pattern_spans = format_spans(f"filter(spans, s -> s.kind != '{RANDOM}')")
    return secrets_df.selectExpr(
        "doc_id",
        *map(build_count_expr, PATTERNS),
        f"sha2({pattern_spans}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        build_count_expr(RANDOM),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir).select("doc_id", "text"))
    hex_expr = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups.selectExpr("doc_id", hex_expr, "component_id")


def token_output(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all token ids in bit-packed form, then read them back and report each document."""
    folder = scratch_folder(spark)
    tokenizer = resolve_tokenizer_path(STORAGE_TOKENIZER, tokenizer_dir)
    write_tokens(read_table(spark, data_dir), folder, tokenizer, END_ID)
    stored_df = read_documents(spark, folder)
    return stored_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts and whether it exceeds the token limit."""
    model_path = resolve_tokenizer_path(COUNTING_MODEL, tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir), model_path)
    return counts.selectExpr("*", f"n_tokens > {TOKEN_LIMIT} AS over_limit")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report each document's removals and output hash."""
    return remove_repeats(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document chunk in packed sequences of 2,048 tokens."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    checksum_expr = "crc32(ids) AS ids_crc32"
    return pack_sequences(
        read_table(spark, data_dir), tokenizer_path, END_ID
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        checksum_expr,
        "doc_tokens",
        "sequence_id",
        "offset",
    )


@releasing_scratch
def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 10 matches of each one whose id is divisible by 100."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(
        vectors.filter("vec_id % 100 = 0"), build_approximation_file(vectors)
    )


@releasing_scratch
def lattice_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood with a language model fitted on a 90% training split."""
    docs = read_table(spark, data_dir)
    holdout_expr = "crc32(string(doc_id)) % 10 <=> 0"
    vocab_path = resolve_tokenizer_path(SCORING_VOCABULARY, tokenizer_dir)
    model = train_language_model(docs.filter(f"NOT ({holdout_expr})"), vocab_path)
    return score_texts(docs, model).selectExpr(
        "doc_id",
        f"{holdout_expr} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Report each document's longest periodic run, with hashes of all runs and retained words."""
    longest_expr = (
        "array_min(transform(runs, r -> struct(-r.length, r.start, r.period, r))).r"
    )
    run_lines_expr = (
        r"transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n')"
    )
    collapsed_expr = f"array_join(regexp_extract_all(collapsed, r'{WORD}', 0), ' ')"
    runs_df = find_periodic_runs(docs).selectExpr("*", f"{longest_expr} AS longest")
    return runs_df.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
        f"sha2({collapsed_expr}, 256) AS collapsed_sha256",
        "n_dropped",
    )


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's infilling format, with hashes of the output and restored text."""
    restored_df = restore_texts(arrange_for_infilling(read_table(spark, data_dir)))
    return restored_df.selectExpr(
        "doc_id",
        "n_units AS n",
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        "restored_sha256",
    )
