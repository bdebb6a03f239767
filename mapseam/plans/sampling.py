"""Sampling and estimation jobs for inspecting data and sizing a run in advance."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from mapseam.frames import aggregate_by
from mapseam.functions import planar
from mapseam.model import ALL_LAYERS, MM_PER_METRE, ROAD_LINEWORK, SNAPPED_LAYERS
from mapseam.operators import grid
from mapseam.operators.contacts import (
    A,
    B,
    compute_intersection_points,
    prepare_join_side,
)
from mapseam.operators.crossings import contour_segments
from mapseam.operators.noding import merge_linework
from mapseam.operators.relational import union_layers, with_row_id
from mapseam.operators.shapes import explode_vertices, in_millimetres, plain_segments
from mapseam.operators.skew import balanced_join, lookup_join
from mapseam.sources.database import Database
from mapseam.sources.scratch import releasing_scratch, scratch_scope, stage

# An estimate is accepted when this many standard errors fit within the allowed error.
_STANDARD_ERRORS = 4
# 2 ** 15 HyperLogLog registers give a standard error of about 0.5 percent.
_SKETCH_BITS = 15


@releasing_scratch
def inspection_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    one_in: int = 50,
    at_least: int = 5,
) -> DataFrame:
    """Return a reproducible random sample of features, stratified by layer and lot.

    Features are ranked by a seeded hash. The ranking is range-partitioned, so even a very
    large lot is distributed across many tasks.
    """
    layers = Database(spark, data_dir, output_dir).require("lot_id", *ALL_LAYERS)
    stratum_keys = ["lot_id", "layer"]
    features = union_layers(layers, "lot_id").selectExpr(
        *stratum_keys,
        f"xxhash64({seed}L, layer, identificador) AS ticket",
        "identificador",
    )
    ranked = with_row_id(features, features.columns, "rank")
    strata = aggregate_by(
        ranked, stratum_keys, "min(rank) AS first", "count(*) AS stratum_size"
    )
    return (
        lookup_join(ranked, strata, stratum_keys)
        .filter(f"rank - first < greatest({at_least}, ceil(stratum_size / {one_in}))")
        .select("layer", "identificador", "lot_id", "stratum_size")
    )


def approx_linework_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tile_size: int = 1000,
) -> DataFrame:
    """Estimate the distinct vertex positions of the road linework per tile, to find dense areas."""
    lines = merge_linework(
        Database(spark, data_dir, output_dir).read_all(*ROAD_LINEWORK)
    )
    vertices = in_millimetres(
        explode_vertices(lines), "x", "y", cast="bigint"
    ).selectExpr(
        *(
            f"floor({axis} / {tile_size * MM_PER_METRE}) AS tile_{axis}"
            for axis in "xy"
        ),
        "xxhash64(x, y) AS position",
    )
    return aggregate_by(
        vertices,
        ["tile_x", "tile_y"],
        "count(*) AS vertex_count",
        f"hll_sketch_estimate(hll_sketch_agg(position, {_SKETCH_BITS})) AS approx_positions",
    )


def estimate_crossing_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    relative_error: float = 0.1,
    absolute_error: float = 100.0,
    first_sample: int = 200_000,
) -> DataFrame:
    """Estimate the number of contour crossings per layer in a few scans.

    One pass counts each layer's segments per grid cell. Cells are then sampled by hash with
    probability proportional to their segment pair count, so dense cells are always included.
    This caps each sampled cell's contribution, which bounds the error regardless of what
    the unsampled cells contain. The initial sample tests about ``first_sample`` pairs per
    layer; a layer is resampled if its error bound exceeds the larger of the two tolerances.
    """
    db = Database(spark, data_dir, output_dir)
    contours = contour_segments(db.read_all("contours", *SNAPPED_LAYERS)["contours"])
    features = union_layers(db.read_all(*SNAPPED_LAYERS))
    feature_counts = dict.fromkeys(SNAPPED_LAYERS, 0) | dict(
        features.groupBy("layer").count().collect()
    )
    estimates = dict.fromkeys(feature_counts, 0)
    with scratch_scope(spark):
        cells = stage(_pairs_per_cell(features, contours))
        totals = aggregate_by(cells, ["layer"], "sum(pairs)").collect()
        # Cells with at least this many pairs are always sampled.
        thresholds = {layer: max(pairs / first_sample, 1.0) for layer, pairs in totals}
        while thresholds:
            pending_features = union_layers(db.read_all(*thresholds))
            results = _estimate_crossings(pending_features, contours, cells, thresholds)
            for layer in list(thresholds):
                estimates[layer], extrapolated_count = results.get(layer, (0, 0))
                lower_bound = estimates[layer] / (1 + relative_error)
                max_threshold = _max_sampling_threshold(
                    extrapolated_count,
                    max(absolute_error, relative_error * lower_bound),
                )
                if thresholds.pop(layer) > max(max_threshold, 1.0):
                    thresholds[layer] = max(max_threshold / 2, 1.0)
    rows = ", ".join(
        f"('{name}', {count}L, {estimates[name]}L)"
        for name, count in feature_counts.items()
    )
    return spark.sql(
        f"VALUES {rows} AS estimates(layer, features, estimated_crossings)"
    )


def _max_sampling_threshold(extrapolated_count: int, allowed_error: float) -> float:
    """Return the largest pair-count threshold that keeps the error within ``allowed_error``.

    A segment pair has at most two intersection points, so the variance is at most twice the
    threshold times the number of crossings in cells with inclusion probability below 1.
    """
    return allowed_error**2 / (
        2 * _STANDARD_ERRORS**2 * (extrapolated_count + allowed_error + 1)
    )


def _pairs_per_cell(features: DataFrame, contours: DataFrame) -> DataFrame:
    """Count feature-contour segment pairs per layer and grid cell, as ``layer, cell, pairs``."""
    segment_cells = grid.explode_cells(plain_segments(features, "layer"))
    line_counts = aggregate_by(segment_cells, ["layer", "cell"], "count(*) AS n")
    contour_counts = aggregate_by(
        grid.explode_cells(contours), ["cell"], "count(*) AS m"
    ).hint("merge")
    return line_counts.join(contour_counts, "cell").selectExpr(
        "layer", "cell", "n * m AS pairs"
    )


def _estimate_crossings(
    features: DataFrame,
    contours: DataFrame,
    cells: DataFrame,
    thresholds: Mapping[str, float],
) -> dict[str, tuple[int, int]]:
    """Return each layer's Horvitz-Thompson estimate and its subtotal from non-certainty cells."""
    threshold_cases = " ".join(
        f"WHEN '{layer}' THEN {pairs!r}D" for layer, pairs in thresholds.items()
    )
    probabilities = cells.selectExpr(
        "layer", "cell", f"pairs / CASE layer {threshold_cases} END AS chance"
    )
    sampled_cells = stage(
        probabilities.filter(
            f"shiftrightunsigned(xxhash64(layer, cell), 11) / {2**53}D < chance"
        )
    )
    lines = grid.explode_cells(plain_segments(features, "layer", "identificador"))
    lines = stage(lines.join(sampled_cells, ["cell", "layer"]))
    sampled_contours = stage(
        grid.explode_cells(contours).join(sampled_cells, "cell", "left_semi")
    )
    a = prepare_join_side(lines, "a_", ["cell"]).rows
    b = prepare_join_side(sampled_contours, "b_", ["cell"]).rows
    intersections = compute_intersection_points(
        balanced_join(a, b, ["cell"]).filter(planar.boxes_intersect(A, B))
    )
    # Use decimals so that the sum does not depend on aggregation order.
    crossing_count = "count(DISTINCT a_identificador, b_identificador, x, y)"
    per_cell = aggregate_by(
        intersections.filter(f"{grid.cell_of('x', 'y')} = cell"),
        ["a_layer", "cell", "a_chance"],
        f"CAST({crossing_count} / least(a_chance, 1) AS decimal(24, 4)) AS weighted",
    )
    totals = aggregate_by(
        per_cell, ["a_layer"], "sum(weighted)", "sum(IF(a_chance < 1, weighted, 0))"
    )
    return {
        layer: (round(total), round(extrapolated_count))
        for layer, total, extrapolated_count in totals.collect()
    }
