"""Connected components and shortest paths for graphs of any size and diameter."""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import DataFrame

from mapseam.frames import aggregate_by, union_all
from mapseam.functions import kernels
from mapseam.operators.skew import lookup_join
from mapseam.sources.scratch import stage, stage_measured


def position_key(x: str, y: str, tile_size: float) -> str:
    """Return SQL for a position's node ID. Positions in the same tile sort together."""
    tile = f"floor({x} / {tile_size}D), floor({y} / {tile_size}D)"
    return f"concat_ws(' ', {tile}, {x} + 0, {y} + 0)"


def connected_components(
    edges: DataFrame,
    chunk_rows: int = kernels.CHUNK_ROWS,
    root_condition: str = "false",
) -> DataFrame:
    """Return ``node, component`` for each node connected to another by edges ``a, b``.

    A component is labelled with one of its nodes, preferring one that satisfies the SQL predicate
    ``root_condition`` (``{}`` is the node placeholder). Each task first reduces its edges to star
    graphs, chunk by chunk, so a high-degree node has one row per chunk. Each node is then merged
    into the centre with the minimum hash, which removes a constant fraction of the nodes per
    iteration regardless of diameter (Bögeholz, Brand and Todor, 2020). This repeats until no
    edges remain.
    """

    def rank_expr(node: str, seed: int) -> str:
        return (
            f"IF({root_condition.format(node)}, {-(2**63)}L, xxhash64({seed}, {node}))"
        )

    schema = f"node {(node_type := dict(edges.dtypes)['a'])}, component {node_type}"
    label_partition = partial(kernels.label_components, chunk_rows=chunk_rows)
    mappings = []
    for seed in count():
        ranked = edges.filter("a != b").hint("rebalance", "a")
        ranked = ranked.selectExpr(
            "a", "b", *(f"{rank_expr(end, seed)} AS rank_{end}" for end in "ab")
        )
        stars = ranked.mapInArrow(label_partition, schema).toDF("node", "centre")
        stars = stars.selectExpr("*", f"{rank_expr('centre', seed)} AS rank")
        rank_window = "OVER (PARTITION BY node ORDER BY rank ROWS UNBOUNDED PRECEDING)"
        window_exprs = (
            f"first(centre) {rank_window} AS component",
            f"row_number() {rank_window} = 1 AS is_first",
        )
        stars, conflict_count = stage_measured(
            stars.selectExpr("node", "centre", *window_exprs),
            "count_if(centre != component)",
        )
        mappings.append(mapping := stars.filter("is_first").select("node", "component"))
        if not conflict_count:
            break
        contracted = relabel(
            stars.selectExpr("component AS a", "centre AS b"), "b", mapping
        )
        edges = contracted.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = relabel(mapping, "component", labels)
    return stage(labels) if mappings else labels


def relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map ``column`` from ``node`` to ``component``, leaving unmatched values unchanged."""
    lookup = labels.selectExpr(
        f"node AS {column}", "component AS _label", "true AS _listed"
    )
    relabelled = f"IF(_listed, _label, {column}) AS {column}"
    return rows.join(lookup, column, "left").selectExpr(
        *(relabelled if name == column else name for name in rows.columns)
    )


def nearest_sinks(
    edges: DataFrame, sinks: DataFrame, chunk_rows: int = kernels.CHUNK_ROWS
) -> DataFrame:
    """Return ``node, hops, value`` for each node that can reach a sink.

    ``edges`` has columns ``node, via, hops`` and ``sinks`` has ``node, value``. Routes are ranked
    by fewest hops, with ties broken by lowest value. Each iteration propagates routes within
    range partitions of the nodes, exchanges them between partitions, and applies pointer
    jumping to edges into nodes with out-degree one. Cycles are allowed.

    Sort-merge joins are used because a broadcast would collect a table of the whole graph
    on the driver in every iteration.
    """
    state = _keep_shortest_routes(
        edges.selectExpr("node", "via", "bigint(hops) AS hops"),
        sinks.selectExpr("node", "0L AS hops", "value"),
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in state.dtypes)
    propagate_routes = partial(kernels.spread_routes, chunk_rows=chunk_rows)
    state, row_count = stage_measured(state)
    # Range partitioning sends the driver a sample per partition, so use at most one per chunk.
    partition_args = [row_count // chunk_rows + 1] if row_count > chunk_rows else []
    while True:
        partitioned = state.repartitionByRange(*partition_args, "node", "via")
        state = stage(
            partitioned.sortWithinPartitions("node", "via").mapInArrow(
                propagate_routes, schema
            )
        )
        edges = state.filter("via IS NOT NULL").drop("value")
        known_routes = state.filter("via IS NULL")
        routes = aggregate_by(
            known_routes, ["node"], "min(struct(hops, value)) AS route"
        ).hint("merge")
        candidate_routes = lookup_join(
            edges, routes.toDF("via", "route"), ["via"]
        ).selectExpr("node", "hops + route.hops AS hops", "route.value")
        improved_routes = (
            lookup_join(candidate_routes, routes, ["node"], "left")
            .filter("route IS NULL OR struct(hops, value) < route")
            .drop("route")
        )
        routes = routes.select("node", "route.*")
        if not improved_routes.count():
            return routes
        state = _keep_shortest_routes(
            _contract_paths(edges), union_all([routes, improved_routes])
        )


def _contract_paths(edges: DataFrame) -> DataFrame:
    outgoing = aggregate_by(
        edges, ["node"], "count(*) AS ways", "min(via)", "min(hops)"
    )
    single_successors = (
        outgoing.filter("ways = 1").drop("ways").toDF("via", "beyond", "more")
    )
    return lookup_join(
        edges, single_successors.hint("merge"), ["via"], "left"
    ).selectExpr(
        "node", "coalesce(beyond, via) AS via", "hops + coalesce(more, 0) AS hops"
    )


def _keep_shortest_routes(edges: DataFrame, routes: DataFrame) -> DataFrame:
    """Keep the shortest edge per node pair and route per node, dropping edges that only loop."""
    valid_edges = edges.filter(f"node != via AND hops < {2**60}")
    combined = valid_edges.unionByName(routes, allowMissingColumns=True)
    shortest = aggregate_by(
        combined, ["node", "via"], "min(struct(hops, value)) AS best"
    )
    return shortest.select("node", "via", "best.*")
