"""Mix sources to target weights with exact word counts, using only Spark SQL.

Documents get pseudorandom hash keys and are range-sorted by source and key, so a large source
spans many tasks. Prefix sums of document sizes locate the cutoff for each source's budget. If
a budget exceeds the source's size, full epochs are taken before the remainder is sampled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, when

from mapseam.frames import aggregate_by
from mapseam.llm.documents import (
    SPACE,
    WORD,
    row_key,
    join_documents,
    replace_document_text,
)
from mapseam.llm.ordering import with_running_totals
from mapseam.operators.skew import lookup_join
from mapseam.sources.scratch import releasing_scratch, stage

Weights = Mapping[str | None, float] | Sequence[float]


@releasing_scratch
def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, taken, row_key`` for every row.

    Sizes are in words. ``weights`` maps sources to weights, and unlisted sources get zero.
    A sequence is instead assigned round-robin to the sources in code point order, nulls
    last. Targets sum to ``share`` of all words. Each is capped at ``max_epochs`` times the
    source size, and the excess is redistributed to the other sources by weight. For each
    source, ``taken`` (including repeats) sums to its rounded target.

    A null or empty text has size 0, a null source forms its own group, and duplicate rows are
    counted each time. Rows with equal or null ids are ordered by a hash of all their columns.
    Empty input returns an empty plan. The plan is deterministic for the same rows and seed,
    regardless of partitioning.
    """
    size_expr = f"bigint(coalesce(regexp_count(text, r'{WORD}'), 0)) AS size"
    sizes_df = stage(docs.selectExpr("doc_id", "source", size_expr, row_key(docs)))
    source_order = asc_nulls_last("source")
    totals_df = aggregate_by(sizes_df, ["source"], "sum(size) AS source_size")
    sources_df = with_running_totals(
        totals_df, [source_order], number="1", source_start="source_size"
    )
    sources_df = stage(sources_df.withColumn("weight", _source_weight(weights)))
    scale = _words_per_weight(sources_df, share, max_epochs)
    target_expr = (
        f"least(double({max_epochs} * source_size), {scale!r}D * weight) AS target"
    )

    keyed_df = sizes_df.selectExpr("*", f"xxhash64({seed}, doc_id) AS key")
    cumulative_df = with_running_totals(
        keyed_df, [source_order, "key", "row_key"], before="size"
    )
    budget = "bigint(round(target))"
    epoch_size = "greatest(source_size, 1)"
    remaining_budget = f"{budget} % {epoch_size} - (before - source_start)"
    taken_expr = f"({budget} div {epoch_size}) * size + least(greatest({remaining_budget}, 0), size) AS taken"
    return lookup_join(
        cumulative_df, sources_df.selectExpr("*", target_expr), ["source"]
    ).selectExpr(
        "doc_id", "source", "size", "source_size", "target", taken_expr, "row_key"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Sample and repeat documents according to a plan built from them, preserving their ids.

    At most one copy per source is truncated, at the last word within the budget.
    Documents with no words are dropped, and all columns pass through.
    """
    selected_df = join_documents(
        plan.filter("taken > 0").select("row_key", "size", "taken"), docs
    )
    copies_df = selected_df.selectExpr(
        "document", "size", "explode(sequence(taken, 1L, -size)) AS wanted"
    )
    words_expr = (
        f"split(document.text, r'(?<=[^{SPACE}])(?=[{SPACE}])', int(wanted) + 1)"
    )
    text_expr = f"IF(wanted >= size, document.text, array_join(slice({words_expr}, 1, int(wanted)), ''))"
    return replace_document_text(
        copies_df.selectExpr("document", f"{text_expr} AS text")
    )


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if not isinstance(weights, Mapping):
        return lit([float(value) for value in values])[
            expr(f"int(number % {len(values)})")
        ]
    return reduce(
        lambda acc, source: when(
            col("source").eqNullSafe(source), weights[source]
        ).otherwise(acc),
        weights,
        lit(0.0),
    )


def _words_per_weight(sources_df: DataFrame, share: float, max_epochs: int) -> float:
    """Find words per unit weight by water-filling, until uncapped sources absorb the remainder."""
    scale = 0.0
    while True:
        is_capped = f"{max_epochs} * source_size <= {scale!r}D * weight"
        total_size, capped_size, uncapped_weight = sources_df.selectExpr(
            "sum(source_size)",
            f"sum(IF({is_capped}, source_size, 0))",
            f"sum(IF({is_capped}, 0, CAST(weight AS decimal(28, 12))))",
        ).first()
        next_scale = (
            (share * total_size - max_epochs * capped_size) / float(uncapped_weight)
            if uncapped_weight
            else 0
        )
        if next_scale <= scale:
            return scale
        scale = next_scale
