"""Iteratively snap all layers until the moved vertices create no new crossings.

The first pass processes all segments. Most of its edits only insert a vertex along an existing
line, so the second pass is limited to corridors where a line has shifted, or has bent slightly
next to one that it touches. Each later pass processes the corridors around all edits from the
previous pass and buffers the updated geometries in a small overlay. A final audit of all crossings
detects height conflicts. If it finds a crossing without a vertex, iteration resumes from there.

Geometries are staged in buckets by feature key and stay bucketed while edited and merged back.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from mapseam.errors import SnapConvergenceError
from mapseam.frames import run_concurrently, aggregate_by, union_all
from mapseam.functions import geometry as geo
from mapseam.functions.planar import Segment
from mapseam.model import (
    EDITABLE_LAYERS,
    COINCIDENCE_TOLERANCE,
    SNAP_TOLERANCE,
    SNAPPED_LAYERS,
)
from mapseam.operators.containment import exclude_masked_points
from mapseam.operators.crossings import (
    DistinctContours,
    count_vertices,
    deduplicate_locations,
    find_unsnapped_candidates,
    find_line_intersections,
    find_segment_crossing_locations,
    with_nearest_vertices,
)
from mapseam.operators.grid import Corridor, Region
from mapseam.operators.ground import culverts
from mapseam.operators.relational import union_layers
from mapseam.operators.shapes import point_layer
from mapseam.operators.snapping import (
    CHANGE_TYPES,
    apply_edits,
    editable_segments,
    plan_segment_edits,
    plan_shape_edits,
)
from mapseam.operators.tiles import ROWS_PER_VERTEX
from mapseam.plans import eligibility
from mapseam.plans.eligibility import FEATURE_KEYS
from mapseam.plans.stages import run_stages
from mapseam.sources.backups import backup_copies
from mapseam.sources.checks import check_geometries
from mapseam.sources.database import Database, Outputs
from mapseam.sources.scratch import (
    BucketSpec,
    measured,
    empty_like,
    union_rare_branch,
    stage,
    stage_rare_rows,
    stage_measured,
)

_REPORT = "snapping_passes"
_CONFLICTS = "height_conflicts"
_FEATURE_HASH = "xxhash64(identificador, layer, geometria)"
_IS_BANK = "layer = 'water_areas'"
_IS_LINE = "layer NOT IN ('water_areas', 'contours')"
_SEGMENT = Segment.named()
# An edited line stays within one tolerance of the segments adjacent to the edit. Any target
# competing with one of its crossings for a vertex is within two more tolerances.
_SEARCH_RADIUS_FACTOR = 3


def snap_until_stable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace_backups: bool = False,
    tolerance: float = SNAP_TOLERANCE,
) -> DataFrame:
    """Snap all five layers together, iterating until a pass produces no edits.

    The six edited layers are backed up first and published together at the end. If a pass
    cycles back to an earlier state, the job fails and publishes no edited layer. Returns,
    per ``pass_number`` and ``layer``, the number of ``crossings`` examined and of vertices
    ``inserted``, ``moved`` or changed in ``height_only``.

    Where contours of different heights intersect, one vertex cannot match both. Such
    crossings are counted as the last pass's ``height_conflicts``, and published under that name.
    """
    db = Database(spark, data_dir, output_dir)
    stages = {
        "backup": partial(backup_copies, db, EDITABLE_LAYERS, replace_backups),
        "settle": partial(_snap_to_convergence, db, tolerance),
    }
    with db.decoding_once():
        check_geometries(db.read_all(*eligibility.snapping_inputs(SNAPPED_LAYERS)))
        run_stages(db, "snap until stable", stages)
    return db.read(_REPORT)


def _snap_to_convergence(db: Database, tolerance: float) -> Outputs:
    state = _IterationState(db, tolerance)
    state.settle_everywhere()
    conflicts, missing_count = stage_measured(
        _find_unsnapped_crossings(db, state.shapes()), "count_if(lacks_vertex)"
    )
    while missing_count:
        missing_vertices = conflicts.filter("lacks_vertex").selectExpr(
            *Segment.point().columns()
        )
        if not (changed := state.settle_along(missing_vertices)):
            break
        region = Region.around(union_all(changed), _SEARCH_RADIUS_FACTOR * tolerance)
        region_conflicts = region.points(
            _find_unsnapped_crossings(db, stage(region.features(state.shapes())))
        )
        updated_conflicts = conflicts.exceptAll(region.points(conflicts)).unionByName(
            region_conflicts
        )
        conflicts, missing_count = stage_measured(
            updated_conflicts, "count_if(lacks_vertex)"
        )
    events = [
        *state.events,
        conflicts.selectExpr(str(state.number), "layer", f"'{_CONFLICTS}'", "copies"),
    ]
    report = aggregate_by(
        union_all(df.toDF("pass_number", "layer", "event", "n") for df in events),
        ["pass_number", "layer"],
        *(
            f"sum(IF(event = '{e}', n, 0)) AS {e}"
            for e in ("crossings", *CHANGE_TYPES, _CONFLICTS)
        ),
    )
    layers = {
        name: partial(state.put_back, name, layer)
        for name, layer in db.read_all(*EDITABLE_LAYERS).items()
    }
    return {
        **layers,
        _REPORT: report,
        _CONFLICTS: point_layer(conflicts.drop("lacks_vertex")),
    }


class _IterationState:
    """Tracks the current geometries and the crossings and edits recorded by each pass."""

    def __init__(self, db: Database, tolerance: float) -> None:
        self._masks = culverts(db.read("structures"))
        self._tolerance = tolerance
        features = eligibility.union_eligible_features(db, SNAPPED_LAYERS)
        shapes = features.unionByName(union_layers(db.read_all("contours")))
        self._vertices = count_vertices(shapes)
        self._buckets = BucketSpec.sized(
            db.spark, FEATURE_KEYS, ROWS_PER_VERTEX * self._vertices
        )
        self._base = self._buckets.scatter(shapes)
        self._overlay = empty_like(self._base)
        self._states = [0]
        self.number, self.events = 0, []

    def shapes(self) -> DataFrame:
        return self._base.join(
            self._overlay, list(FEATURE_KEYS), "left_anti"
        ).unionByName(self._overlay)

    def put_back(self, name: str, layer: DataFrame) -> DataFrame:
        """Merge the current geometries into a layer, preserving all its rows and columns."""
        key = layer["identificador"].cast(self._base.schema["identificador"].dataType)
        df = layer.select(key, lit(name), struct("*")).toDF(*FEATURE_KEYS, "stored")
        df = self._buckets.scatter(df)
        geometry = expr("IF(newer IS NULL, stored.geometria, newer.geometria)")
        updated_row = col("stored").withField("geometria", geometry).alias("stored")
        for shapes in (self._base, self._overlay):
            updates = shapes.filter(f"layer = '{name}'").selectExpr(
                *FEATURE_KEYS, "struct(geometria) newer"
            )
            df = df.join(updates.hint("merge"), list(FEATURE_KEYS), "left").select(
                *FEATURE_KEYS, updated_row
            )
        return df.select("stored.*")

    def settle_everywhere(self) -> None:
        """Snap all crossings, then iterate wherever the edits may have created new ones."""
        base, buckets = self._base, self._buckets
        targets = buckets.stage(
            deduplicate_locations(buckets.deal(self._all_contacts()))
        )
        edits = buckets.stage(
            plan_shape_edits(
                base, targets, FEATURE_KEYS, self._tolerance, COINCIDENCE_TOLERANCE
            )
        )
        self._record(targets, edits)
        if not measured(edits.select("change"), "count(*)")[1]:
            return
        self._base = buckets.stage(apply_edits(base, edits, FEATURE_KEYS))
        adjacent_segments = edits.selectExpr(
            *FEATURE_KEYS, "change", "shift", "inline(beside)"
        )
        touch_points = targets.filter("NOT computed").selectExpr(
            *FEATURE_KEYS, "x AS x1", "y AS y1"
        )
        candidates = adjacent_segments.join(
            touch_points.hint("merge"), list(FEATURE_KEYS), "left_semi"
        )
        bent = candidates.filter("change = 'inserted'").join(
            touch_points, touch_points.columns, "left_semi"
        )
        shifted = adjacent_segments.filter(f"shift > {COINCIDENCE_TOLERANCE}D")
        dirty_segments, count = stage_measured(
            shifted.unionByName(bent).select(*_SEGMENT)
        )
        if count:
            self.settle_along(dirty_segments)

    def settle_along(self, dirty_segments: DataFrame) -> list[DataFrame]:
        """Snap around the given segments, then around each pass's edits, until convergence.

        Returns the segments adjacent to the edits, one DataFrame per pass that made changes.
        """
        changed = []
        while True:
            corridor = Corridor.along(
                dirty_segments, _SEARCH_RADIUS_FACTOR * self._tolerance
            )
            shapes, masks = map(corridor.region.features, (self.shapes(), self._masks))
            segments = stage(
                corridor.segments(_segments_with_height(shapes), 2 * self._tolerance)
            )
            targets = stage(_targets(segments, masks, corridor))
            planned_edits = plan_segment_edits(
                segments.drop("height"),
                targets,
                FEATURE_KEYS,
                self._tolerance,
                COINCIDENCE_TOLERANCE,
            )
            edits, count = stage_measured(planned_edits)
            self._record(targets, edits)
            if not count:
                return changed
            self._apply(edits)
            changed.append(dirty_segments := edits.selectExpr("inline(beside)"))

    def _all_contacts(self) -> DataFrame:
        """Return every crossing for both its feature and its contour; may contain duplicates."""
        contours = self._base.filter("layer = 'contours'")
        bank_crossings, line_crossings = (
            find_line_intersections(
                self._base.filter(predicate), contours, self._vertices, FEATURE_KEYS
            )
            for predicate in (_IS_BANK, _IS_LINE)
        )
        bank_crossings = stage_rare_rows(deduplicate_locations(bank_crossings))
        crossings = union_rare_branch(
            line_crossings,
            bank_crossings,
            lambda: exclude_masked_points(bank_crossings, self._masks),
        )
        return crossings.drop("is_contour").fillna({"layer": "contours"})

    def _record(self, targets: DataFrame, edits: DataFrame) -> None:
        self.number += 1
        self.events.append(
            targets.selectExpr(str(self.number), "layer", "'crossings'", "1L")
        )
        self.events.append(edits.selectExpr(str(self.number), "layer", "change", "1L"))

    def _apply(self, edits: DataFrame) -> None:
        originals = self.shapes().join(edits, list(FEATURE_KEYS), "left_semi")
        edited = apply_edits(
            originals.selectExpr("*", f"{_FEATURE_HASH} AS before"), edits, FEATURE_KEYS
        )
        unchanged = self._overlay.join(edits, list(FEATURE_KEYS), "left_anti")
        overlay = unchanged.unionByName(edited, allowMissingColumns=True)
        overlay, hash_delta = stage_measured(
            overlay, f"bit_xor(before ^ {_FEATURE_HASH})"
        )
        self._overlay, state_hash = (
            overlay.drop("before"),
            self._states[-1] ^ hash_delta,
        )
        if state_hash in self._states:
            raise SnapConvergenceError(
                f"pass {self.number} undoes earlier ones; try another tolerance"
            )
        self._states.append(state_hash)


def _segments_with_height(shapes: DataFrame) -> DataFrame:
    return editable_segments(
        shapes.selectExpr("*", f"{geo.height('geometria')} AS height")
    )


def _targets(segments: DataFrame, masks: DataFrame, within: Corridor) -> DataFrame:
    """Return the segments' crossings as snap targets for both the feature and the contour."""
    contours = segments.filter("layer = 'contours' AND height IS NOT NULL")
    contours = contours.select("identificador", "height", *_SEGMENT)

    def find_crossings(predicate: str) -> DataFrame:
        locations = find_segment_crossing_locations(
            segments.filter(predicate).select(*FEATURE_KEYS, *_SEGMENT),
            contours,
            FEATURE_KEYS,
        )
        return stage_rare_rows(within.points(locations))

    predicates = _IS_BANK, _IS_LINE
    bank_crossings, line_crossings = run_concurrently(
        segments.sparkSession, [partial(find_crossings, p) for p in predicates]
    )
    locations = union_rare_branch(
        line_crossings,
        bank_crossings,
        lambda: exclude_masked_points(bank_crossings, masks),
    )
    aggregations = "min(z) AS z", "bool_and(computed) AS computed"
    return aggregate_by(
        locations.fillna({"layer": "contours"}),
        [*FEATURE_KEYS, "x", "y"],
        *aggregations,
    )


def _find_unsnapped_crossings(db: Database, shapes: DataFrame) -> DataFrame:
    """Return crossings without a shared 3D vertex, with duplicate contours counted in ``copies``."""
    contours = DistinctContours.of(shapes.filter("layer = 'contours'"))
    features = shapes.filter("layer != 'contours'")
    points = eligibility.exclude_culvert_crossings(
        db, find_unsnapped_candidates(features, contours.rows, FEATURE_KEYS)
    )
    points = stage(points.select("layer", *points.drop("layer").columns))
    contour_keys = points.selectExpr(
        "cdn_identificador AS identificador", "'contours' AS layer"
    )
    features = features.join(points, list(FEATURE_KEYS), "left_semi")
    crossed_contours = shapes.join(contour_keys, list(FEATURE_KEYS), "left_semi")
    audited = with_nearest_vertices(
        points, features, crossed_contours, COINCIDENCE_TOLERANCE, same_height=True
    )
    unsnapped = audited.filter("feature_gap IS NULL OR contour_gap IS NULL")
    return contours.weighted(unsnapped.drop("feature_gap", "contour_gap"))
