"""Models that predict missing road levels and edge-to-road links.

Both jobs hold out records whose key is divisible by five (non-numeric keys are hashed first),
save the trained model in ``<output_dir>/models``, and publish its holdout metrics. Given
the path of a saved ``model``, they score the dataset with it instead of training.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from mapseam.frames import aggregate_by
from mapseam.functions import geometry as geo
from mapseam.functions import planar
from mapseam.functions.text import sql_string_list
from mapseam.model import ROAD_LEVEL
from mapseam.operators.contacts import A, B
from mapseam.operators.crossings import weighted_height_errors
from mapseam.operators.proximity import neighbouring_segments
from mapseam.operators.quantiles import quantile, quantile_summaries
from mapseam.operators.shapes import explode_segments
from mapseam.operators.skew import lookup_join
from mapseam.plans.stored_links import MAX_LINK_DISTANCE
from mapseam.sources.database import Database
from mapseam.sources.scratch import scratch_scope, stage

log = logging.getLogger(__name__)

# Level codes per label. Order matters: a label's position is its class index in saved models.
LEVEL_CODES = {"ground": ("0",), "above": ("1", "2"), "below": ("-1",)}
_HOLDOUT_CONDITION = (
    "coalesce(try_cast(identificador AS bigint), xxhash64(identificador)) % 5 = 0"
)
_LEVEL_FEATURES = (
    "crossings",
    "median_error",
    "least_error",
    "greatest_error",
    "step_length",
)
_LINK_FEATURES = (
    "least_gap",
    "mean_gap",
    "excess_gap",
    "gap_spread",
    "coverage",
    "height_gap",
)


def predict_road_level(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Classify roads as on, above or below ground from their heights at contour crossings.

    Minority classes are upweighted in training. Per-label recall on the holdout set
    is published as ``road_level_recall``.
    """
    db = Database(spark, data_dir, output_dir)
    labels = f"array({sql_string_list(LEVEL_CODES)})"
    with scratch_scope(spark):
        roads = stage(_build_road_features(*db.read_all("roads", "contours").values()))
        training = _with_class_weights(
            roads.filter("target IS NOT NULL AND NOT held_out")
        )
        scored = _score(db, "road_level", roads, training, _LEVEL_FEATURES, model)
        predictions = scored.selectExpr(
            "identificador",
            f"get({labels}, target) AS label",
            "held_out",
            f"element_at({labels}, int(array_position(chances, array_max(chances)))) AS predicted",
            "array_max(chances) AS confidence",
            "crossings",
        )
        recall = aggregate_by(
            predictions.filter("held_out"),
            ["label"],
            "count(*) AS roads",
            "avg(int(predicted = label)) AS recall",
            "count_if(crossings > 0) AS roads_at_contours",
            "avg(IF(crossings > 0, int(predicted = label), NULL)) AS recall_at_contours",
        )
        db.publish(
            {"road_levels": predictions.drop("crossings"), "road_level_recall": recall}
        )
    return db.read("road_levels")


def predict_edge_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str | None = None,
    reach: float = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Predict each road edge's centreline within ``reach``, using the stored links as labels.

    The fraction of holdout edges matched to a linked road is published as ``edge_link_hits``.
    """
    db = Database(spark, data_dir, output_dir)
    edges, roads, links = db.read_all("road_edges", "roads", "road_links").values()
    with scratch_scope(spark):
        candidates = _label_pairs(_build_pair_features(edges, roads, reach), links)
        training = candidates.filter("has_link AND NOT held_out")
        scored = _score(db, "edge_links", candidates, training, _LINK_FEATURES, model)
        edge_cols = ["identificador", "held_out", "candidate_count"]
        best_match_expr = (
            "min(struct(chances[0] AS doubt, mean_gap, road_id, target)) AS best"
        )
        best_matches = stage(
            aggregate_by(scored, [*edge_cols, "has_link"], best_match_expr)
        )
        predictions = best_matches.selectExpr(
            *edge_cols, "best.road_id", "1 - best.doubt AS confidence"
        )
        holdout = best_matches.filter("held_out AND has_link")
        metrics = holdout.selectExpr(
            "count(*) AS edges", "avg(best.target) AS hit_rate"
        )
        db.publish({"edge_link_choices": predictions, "edge_link_hits": metrics})
    return db.read("edge_link_choices")


def _score(
    db: Database,
    model_name: str,
    df: DataFrame,
    training: DataFrame,
    feature_cols: Sequence[str],
    model_path: str | None,
) -> DataFrame:
    """Load or train a model and add its class probabilities to ``df`` as ``chances``.

    Falls back to ``[0.5, 0.5]`` when there is no saved model and no training data.
    """
    if model_path:
        model = PipelineModel.load(model_path)
    elif training.isEmpty():
        return df.selectExpr("*", "array(0.5D, 0.5D) AS chances")
    else:
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        tree = DecisionTreeClassifier(
            labelCol="target", weightCol="weight", maxDepth=4, maxBins=256, seed=0
        )
        model = Pipeline(stages=[assembler, tree]).fit(training)
        save_path = f"{db.output_dir}/models/{model_name}-{uuid4().hex[:12]}"
        model.save(save_path)
        log.info("saved the model in %s", save_path)
    return model.transform(df).withColumn("chances", vector_to_array("probability"))


def _with_class_weights(labelled: DataFrame) -> DataFrame:
    """Add a ``weight`` column that balances the classes among roads with contour crossings.

    Other roads carry no height signal, so they keep weight 1 to favour the majority class.
    """
    class_counts = dict(
        labelled.filter("crossings > 0").groupBy("target").count().collect()
    )
    max_count = max(class_counts.values(), default=1)
    weights = ", ".join(
        f"{max_count / class_counts.get(i, 1)}D" for i in range(len(LEVEL_CODES))
    )
    return labelled.selectExpr(
        "*", f"IF(crossings > 0, get(array({weights}), target), 1D) AS weight"
    )


def _build_road_features(roads: DataFrame, contours: DataFrame) -> DataFrame:
    """Return each road's ``target`` class, ``held_out`` flag and feature columns."""
    crossings = weighted_height_errors(roads, contours, ["identificador"])
    error_stats = quantile_summaries(
        crossings, ["identificador"], "error", "copies", 0.04
    ).selectExpr(
        "identificador",
        "total AS crossings",
        f"{quantile(0.5)} AS median_error",
        "lowest AS least_error",
        "highest AS greatest_error",
    )
    class_cases = " ".join(
        f"WHEN {ROAD_LEVEL} IN ({sql_string_list(codes)}) THEN {i}"
        for i, codes in enumerate(LEVEL_CODES.values())
    )
    vertex_spacing = (
        f"{geo.length('geometria')} / greatest({geo.vertex_count('geometria')} - 1, 1)"
    )
    return (
        roads.selectExpr(
            "identificador",
            f"CASE {class_cases} END AS target",
            f"{vertex_spacing} AS step_length",
        )
        .join(error_stats, "identificador", "left")
        .selectExpr(
            "identificador",
            "target",
            f"target IS NOT NULL AND {_HOLDOUT_CONDITION} AS held_out",
            *(f"coalesce({name}, 0) AS {name}" for name in _LEVEL_FEATURES),
        )
    )


def _build_pair_features(
    edges: DataFrame, roads: DataFrame, max_distance: float
) -> DataFrame:
    """Compute features for each nearby edge-road pair, measuring gaps from edge segment midpoints."""

    def to_segments(layer: DataFrame, *extra_cols: str) -> DataFrame:
        segments = explode_segments(
            layer.selectExpr("identificador", "geometria", *extra_cols)
        )
        return segments.selectExpr("*", "(z1 + z2) / 2 AS z").drop("z1", "z2", "ring")

    segment_count = f"{geo.vertex_count('geometria')} - size(geometria.parts) AS steps"
    neighbours = neighbouring_segments(
        to_segments(edges, segment_count),
        to_segments(roads),
        max_distance,
        2 * max_distance,
    )
    midpoint = f"(({A.x1} + {A.x2}) / 2)", f"(({A.y1} + {A.y2}) / 2)"
    per_segment = aggregate_by(
        neighbours.selectExpr(
            "*", f"{planar.distance_to_segment(*midpoint, B)} AS gap"
        ),
        ["a_identificador", "b_identificador", "a_steps", "a_part", "a_pos"],
        "min(distance) AS distance",
        "min(gap) AS gap",
        "min_by(abs(a_z - b_z), gap) AS height_gap",
    )
    return aggregate_by(
        per_segment.filter(f"distance <= {max_distance}D"),
        ["a_identificador", "b_identificador", "a_steps"],
        "min(distance) AS least_gap",
        f"round((sum(gap) + (a_steps - count(*)) * {2 * max_distance}D) / a_steps, 3) AS mean_gap",
        "max(gap) - min(gap) AS gap_spread",
        "count(*) / a_steps AS coverage",
        "coalesce(min(height_gap), 0D) AS height_gap",
    ).withColumnsRenamed(
        {"a_identificador": "identificador", "b_identificador": "road_id"}
    )


def _label_pairs(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Label each pair from the link table and compare it with the edge's other candidates.

    An edge's negative examples together weigh about as much as one positive, regardless of count.
    """
    join_keys = ["identificador", "road_id"]
    stored_links = links.selectExpr("via_rodov_limite_id", "seg_via_rodov_id", "true")
    pairs = stage(
        pairs.join(
            stored_links.toDF(*join_keys, "linked").distinct(), join_keys, "left"
        )
    )
    per_edge = aggregate_by(
        pairs,
        ["identificador"],
        "int(count(*)) AS candidate_count",
        "min(mean_gap) AS best_gap",
        "bool_or(linked) IS true AS has_link",
    )
    return stage(
        lookup_join(pairs, per_edge, ["identificador"]).selectExpr(
            "*",
            "mean_gap - best_gap AS excess_gap",
            "int(linked IS true) AS target",
            "IF(linked, 1D, 1 / candidate_count) AS weight",
            f"{_HOLDOUT_CONDITION} AS held_out",
        )
    )
