"""Brute-force expected results for the contour crossing and snapping jobs."""

from collections import Counter
from itertools import accumulate, pairwise
from math import dist

import numpy as np

from tests.bruteforce import plane
from tests.bruteforce.world import (
    GROUND_LINE_LAYERS,
    ROAD_LEVEL_COLUMN,
    SNAPPED_LAYERS,
    crossings,
    group_by_key,
    find_covering_polygons,
    is_line,
)


def _xyz(point, z):
    return float(point[0]), float(point[1]), z


def _snap_features(shapes, found, side):
    targets = group_by_key((crossing[side], _xyz(*crossing[2:])) for crossing in found)
    return {key: plane.snap(shapes[key], points) for key, points in targets.items()}


def _apply_snapping(shapes, found, side):
    return shapes | {
        key: snapped
        for key, (snapped, _) in _snap_features(shapes, found, side).items()
    }


def _vertex_rows(shapes):
    return [
        (key, part, ring, pos, *vertex)
        for key, shape in shapes.items()
        for part, ring, path in shape
        for pos, vertex in enumerate(path)
    ]


def _snap_layers(db, layer_names, link_pairs=None):
    layers = {"contours": db.shapes("contours")}
    for name in layer_names:
        targets = db.targets(name, layers["contours"], link_pairs)
        layers[name] = _apply_snapping(db.shapes(name), targets, 0)
        layers["contours"] = _apply_snapping(layers["contours"], targets, 1)
    return [
        (name, *row) for name, shapes in layers.items() for row in _vertex_rows(shapes)
    ]


def snap_roads_to_contours(db):
    return _snap_layers(db, ["roads"])


def snap_road_edges_to_contours(db):
    return _snap_layers(db, ["road_edges"])


def snap_breaklines_to_contours(db):
    return _snap_layers(db, ["breaklines"])


def snap_water_axes_to_contours(db):
    return _snap_layers(db, ["water_axes"])


def snap_water_areas_to_contours(db):
    return _snap_layers(db, ["water_areas"])


def snap_all_layers(db):
    return _snap_layers(db, SNAPPED_LAYERS)


def link_then_snap_road_edges(db):
    return _snap_layers(
        db, ["road_edges"], [(road, edge) for road, _, edge in db.links()]
    )


def snap_breaklines_to_banks(db):
    lines = dict(db.shapes("breaklines"))
    bank_vertices = [
        v for s in db.shapes("water_areas").values() for v in plane.points(s)
    ]
    segments = [(key, s) for key, shape in lines.items() for s in plane.segments(shape)]
    targets = group_by_key(
        (segments[j][0], bank_vertices[i])
        for i, j in plane.find_candidate_pairs(
            [[v] for v in bank_vertices], [s for _, s in segments], 0.02
        )
        if bank_vertices[i][2] is not None
        and plane.distance(bank_vertices[i], *segments[j][1]) < 0.01
    )
    lines |= {key: plane.snap(lines[key], points)[0] for key, points in targets.items()}
    return [(key, part, *rest) for key, part, _, *rest in _vertex_rows(lines)]


def snap_change_report(db):
    road_crossings = db.crossings("roads")
    return [
        (name, key, *counts)
        for side, name in enumerate(("roads", "contours"))
        for key, (_, counts) in _snap_features(
            db.shapes(name), road_crossings, side
        ).items()
        if any(counts)
    ]


def restore_from_backup(db):
    changed = {row[:2] for row in snap_change_report(db)}
    return [
        (
            name,
            key,
            (name, key) in changed,
            len(plane.points(shape)),
            plane.length(shape),
        )
        for name in ("roads", "contours")
        for key, shape in db.shapes(name).items()
    ]


def contour_crossing_points(db):
    return [
        (name, f, c, *_xyz(p, z))
        for name in SNAPPED_LAYERS
        for f, c, p, z in db.crossings(name)
    ]


def culvert_masked_crossings(db):
    water_crossings = crossings(db.shapes("water_areas"), db.shapes("contours"))
    masks = find_covering_polygons(
        [point for _, _, point, _ in water_crossings], db.culverts()
    )
    return [
        (f, c, *_xyz(p, z), len(m), min(m))
        for (f, c, p, z), m in zip(water_crossings, masks)
        if m
    ]


def crossing_points_per_contour(db):
    points_by_contour = group_by_key(
        ((c, z), (f, *_xyz(p, z)[:2])) for f, c, p, z in db.crossings("roads")
    )
    for key, points in points_by_contour.items():
        roads, xs, ys = zip(*sorted(points))
        yield *key, len(set(roads)), len(roads), list(xs), list(ys)


def _nearest_vertex_distance(shape, point, z=None):
    xy = tuple(map(float, point))
    distances = (
        dist(v[:2], xy) for _, _, path in shape for v in path if z is None or v[2] == z
    )
    return min(distances, default=np.inf)


def _audit_shared_vertices(db):
    """Return ``(layer, feature, contour, feature lacks vertex, contour lacks vertex)`` per crossing."""
    contours = db.shapes("contours")
    return [
        (
            name,
            f,
            c,
            _nearest_vertex_distance(db.shapes(name)[f], p, z) > 1e-6,
            _nearest_vertex_distance(contours[c], p, z) > 1e-6,
        )
        for name in SNAPPED_LAYERS
        for f, c, p, z in db.crossings(name)
    ]


def missing_shared_vertices(db):
    flags_by_pair = group_by_key(
        (row[:3], row[3:]) for row in _audit_shared_vertices(db)
    )
    return [
        (*k, len(v), *map(sum, zip(*v)))
        for k, v in flags_by_pair.items()
        if any(map(any, v))
    ]


def lot_quality_scorecard(db):
    unshared = group_by_key(
        (row[:2], any(row[3:])) for row in _audit_shared_vertices(db)
    )
    for name in SNAPPED_LAYERS:
        for lot, keys in group_by_key(
            (r["lot_id"], k) for k, r in db.keyed(name).items()
        ).items():
            flags = [unshared[name, key] for key in keys]
            n_crossings = sum(map(len, flags))
            n_empty = sum(not db.shapes(name)[key] for key in keys)
            n_shared = n_crossings - sum(map(sum, flags))
            yield name, lot, len(keys), n_empty, n_crossings, n_shared, sum(
                map(any, flags)
            )


def snap_tolerance_sweep(db):
    for name in GROUND_LINE_LAYERS:
        layer_crossings = db.crossings(name)
        feature_dists = np.array(
            [
                _nearest_vertex_distance(db.shapes(name)[f], p)
                for f, _, p, _ in layer_crossings
            ]
        )
        contour_dists = np.array(
            [
                _nearest_vertex_distance(db.shapes("contours")[c], p)
                for _, c, p, _ in layer_crossings
            ]
        )
        for mm in (1, 5, 10, 20, 50, 100):
            yield name, mm, len(layer_crossings), int(
                sum(feature_dists < mm / 1000)
            ), int(sum(contour_dists < mm / 1000))


def compute_height_errors(shapes, found):
    """Yield ``(feature, contour, height, error)`` for each contour crossing of a 3D line."""
    for key, contour, point, z in found:
        containing_segments = (
            (a, b)
            for _, _, path in shapes[key]
            for a, b in pairwise(path)
            if a[2] is not None and a[:2] != b[:2] and plane.on_segment(point, a, b)
        )
        for a, b in containing_segments:
            interpolated_z = a[2] + (b[2] - a[2]) * dist(a[:2], point) / dist(
                a[:2], b[:2]
            )
            yield key, contour, z, abs(interpolated_z - z)
            break


def crossing_height_mismatch(db):
    for name in GROUND_LINE_LAYERS:
        height_errors = compute_height_errors(db.shapes(name), db.crossings(name))
        for pair, errors in group_by_key(
            (row[:3], row[3]) for row in height_errors if row[3] > 1
        ).items():
            yield name, *pair, max(errors), len(errors)


def _build_height_profiles(db, name):
    """Yield ``(key, part, path, vertex stations, height by station)`` for each path."""
    crossings_by_feature = group_by_key(
        (f, (p, z)) for f, _, p, z in db.crossings(name)
    )
    for key, shape in db.eligible(name).items():
        for part, _, path in shape:
            segments = list(pairwise(plane.to_2d(path)))
            stations = list(
                accumulate((dist(*segment) for segment in segments), initial=0.0)
            )
            heights = {}
            for point, z in crossings_by_feature[key]:
                for n, (a, b) in enumerate(segments):
                    if plane.on_segment(point, a, b):
                        station = stations[n] + dist(a, point)
                        heights[station] = min(z, heights.get(station, z))
                        break
            yield key, part, path, stations, dict(sorted(heights.items()))


def drape_flat_lines(db):
    return [
        (
            name,
            key,
            part,
            pos,
            np.interp(station, [*heights], [*heights.values()]) if heights else None,
        )
        for name in GROUND_LINE_LAYERS
        for key, part, path, stations, heights in _build_height_profiles(db, name)
        if path[0][2] is None
        for pos, station in enumerate(stations)
    ]


def split_roads_at_contours(db):
    for key, part, _, stations, heights in _build_height_profiles(db, "roads"):
        for piece, (start, end) in enumerate(
            pairwise(sorted({0.0, stations[-1], *heights}))
        ):
            start_z = heights.get(start)
            end_z = heights.get(end)
            gradient = (
                None if None in (start_z, end_z) else (end_z - start_z) / (end - start)
            )
            yield key, part, piece, end - start, start_z, end_z, gradient


def _select_ground_level_edits(db):
    return db.select(
        "road_edits",
        lambda e: e["edit_kind"] in ("insert", "update")
        and e[ROAD_LEVEL_COLUMN] == "0"
        and is_line(e["geometria"]),
    )


def stream_snap_edited_roads(db):
    shapes = _select_ground_level_edits(db)
    snapped = _apply_snapping(shapes, crossings(shapes, db.shapes("contours")), 0)
    return [(key, part, *rest) for key, part, _, *rest in _vertex_rows(snapped)]


def stream_daily_height_errors(db):
    edits = db.keyed("road_edits")
    shapes = _select_ground_level_edits(db)
    group_keys = {
        key: (edits[key]["edited_at"].date(), edits[key]["lot_id"])
        for key, shape in shapes.items()
        if edits[key]["edited_at"] and plane.height(shape) is not None
    }
    errors = list(
        compute_height_errors(shapes, crossings(shapes, db.shapes("contours")))
    )
    crossing_counts = Counter(group_keys.get(key) for key, *_ in errors)
    bad_edit_counts = Counter(
        group_keys.get(key) for key in {key for key, *_, error in errors if error > 1}
    )
    return [
        (*group, n, crossing_counts[group], bad_edit_counts[group])
        for group, n in Counter(group_keys.values()).items()
    ]
