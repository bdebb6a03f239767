"""Document table conventions and helpers shared by all operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from mapseam.frames import identifier

# Words are separated by ASCII whitespace: space, tab, LF, VT, FF and CR.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"
# Hash that distinguishes the rows returned by ``select_texts``.
CONTENT_HASH = "xxhash64(doc_id, text)"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` (null becomes empty) and any extra SQL expressions."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text", *extra_exprs
    )


def total_order_keys(
    sort_key: str, content_hash: str = CONTENT_HASH
) -> tuple[str, str]:
    """Return two SQL integers that order rows by ``sort_key``, nulls last, with ties by hash."""
    tiebreaker = f"({content_hash} & {2**62 - 1}) + IF({sort_key} IS NULL, {2**62}, 0)"
    return f"coalesce({sort_key}, {2**63 - 1})", tiebreaker


def row_key(docs: DataFrame) -> str:
    """Build the ``row_key`` expression, which distinguishes rows even with null or duplicate ids.

    Operators compute decisions on narrow rows, then join them back to the documents on this key.
    """
    metadata_cols = ", ".join(
        identifier(name) for name in docs.columns if name != "text"
    )
    return f"struct(doc_id, xxhash64(text, to_json(struct({metadata_cols}))) AS content) AS row_key"


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents whose ``row_key`` appears in ``rejected``."""
    return (
        _key_documents(docs).join(rejected, "row_key", "left_anti").select("document.*")
    )


def join_documents(decisions: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each decision to its ``document`` struct, deduplicating documents on ``row_key``."""
    row_number = expr("row_number() OVER (PARTITION BY row_key ORDER BY row_key)")
    unique_docs = (
        _key_documents(docs)
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
        .drop("repeat")
    )
    return unique_docs.join(decisions, "row_key")


def replace_document_text(df: DataFrame) -> DataFrame:
    """Flatten ``document``, replacing its text with the ``text`` column and updating ``n_chars``.

    An ``n_chars`` column with a non-integer type is passed through unchanged.
    """
    schema = df.schema["document"].dataType
    overrides = {"text": "text"}
    if "n_chars" in schema.names and isinstance(
        schema["n_chars"].dataType, IntegralType
    ):
        overrides["n_chars"] = (
            "IF(text != document.text, length(text), document.n_chars)"
        )
    return df.selectExpr(
        *(
            f"{overrides.get(name, f'document.{identifier(name)}')} AS {identifier(name)}"
            for name in schema.names
        )
    )


def _key_documents(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(row_key(docs), "struct(*) AS document")
