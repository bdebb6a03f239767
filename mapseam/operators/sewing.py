"""Merge line paths that share endpoints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mapseam.frames import aggregate_by
from mapseam.functions import geometry as geo
from mapseam.functions import kernels
from mapseam.operators.graphs import connected_components
from mapseam.operators.shapes import path_ends
from mapseam.sources.scratch import stage


def merge_connected_paths(
    paths: DataFrame, match_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge open paths wherever exactly two endpoints with equal ``match_cols`` coincide.

    Paths are keyed by ``identificador, part`` and may be reversed. Returns ``match_cols``,
    the smallest source key as ``first_id, first_part``, ``piece_count`` and ``path``.
    """
    pieces = paths.selectExpr("concat_ws(' ', identificador, part) AS piece", "*")
    endpoints = path_ends(
        pieces.filter(f"NOT {geo.is_closed('path')}").select(
            "piece", *match_cols, "path"
        )
    )
    node_keys = ["x", "y", *match_cols]
    nodes = aggregate_by(
        endpoints, node_keys, "count(*) AS ends", "min(piece) AS a", "max(piece) AS b"
    )
    merge_nodes = stage(nodes.filter("ends = 2"))
    components = connected_components(merge_nodes.select("a", "b")).toDF(
        "piece", "line"
    )
    piece_order = (
        endpoints.join(components, "piece")
        .join(merge_nodes, node_keys, "left")
        .selectExpr("line", "piece", "which_end", "x", "y", "ends IS NOT NULL AS sewn")
        .repartition("line")
        .sortWithinPartitions("line", "piece", "which_end")
        .mapInArrow(
            kernels.order_pieces,
            "line string, piece string, which_end string, x double, y double, sewn boolean,"
            " rank bigint",
        )
    )
    oriented_path = "IF(which_end = 'last', reverse(path), path)"
    oriented_pieces = pieces.join(piece_order, "piece", "left").selectExpr(
        "coalesce(line, piece) AS line",
        *match_cols,
        "struct(identificador AS first_id, part AS first_part) AS name",
        "rank",
        f"slice({oriented_path}, IF(rank > 0, 2, 1), size(path)) AS path",
    )
    return aggregate_by(
        oriented_pieces,
        ["line", *match_cols],
        "min(name) AS name",
        "int(count(*)) AS piece_count",
        "flatten(sort_array(collect_list(struct(rank, path))).path) AS path",
    ).select(*match_cols, "name.*", "piece_count", "path")
