"""Expected output rows for the layer validation, overlay, import and export jobs."""

import re
from fractions import Fraction
from itertools import pairwise
from math import dist

from tests.bruteforce import plane
from tests.bruteforce.world import (
    LAYERS,
    find_intersection_points,
    group_by_key,
    find_covering_polygons,
    parse_upload,
    segments_by_key,
)


def _find_layer_intersections(world, left, right):
    return plane.find_intersections(
        segments_by_key(world.shapes(left)), segments_by_key(world.shapes(right))
    )


def breakline_contour_pairs(world):
    intersections = _find_layer_intersections(world, "breaklines", "contours")
    return [
        (*pair, max(map(len, point_sets)) > 1)
        for pair, point_sets in intersections.items()
    ]


def water_area_contour_pairs(world):
    start_points = [
        (k, p[0][:2])
        for k, shape in world.shapes("contours").items()
        for _, _, p in shape
    ]
    covering_areas = find_covering_polygons(
        [point for _, point in start_points], world.shapes("water_areas")
    )
    inside_pairs = {
        (area, key)
        for (key, _), areas in zip(start_points, covering_areas)
        for area in areas
    }
    boundary_pairs = _find_layer_intersections(world, "water_areas", "contours").keys()
    return [(*pair, pair in boundary_pairs) for pair in inside_pairs | boundary_pairs]


def bank_breakline_pairs(world):
    for pair, point_sets in _find_layer_intersections(
        world, "water_areas", "breaklines"
    ).items():
        overlaps = [endpoints for endpoints in point_sets if len(endpoints) > 1]
        nodes = sorted(set().union(*overlaps))
        shared_edges = {
            edge
            for endpoints in overlaps
            for edge in pairwise(
                node for node in nodes if plane.on_segment(node, *endpoints)
            )
        }
        if shared_edges:
            yield *pair, sum(dist(*edge) for edge in shared_edges)


def road_water_crossings_without_structure(world):
    crossings = find_intersection_points(
        world.eligible("roads"), world.eligible("water_axes")
    )
    structure_keys = find_covering_polygons(
        [point for _, _, point in crossings], world.shapes("structures")
    )
    return [
        (a, b, *map(float, point))
        for (a, b, point), keys in zip(crossings, structure_keys)
        if not keys
    ]


def water_axis_length_in_areas(world):
    axes = world.shapes("water_axes")
    areas = world.shapes("water_areas")
    segments = {
        (k, n): [s]
        for k, shape in axes.items()
        for n, s in enumerate(plane.segments(shape))
    }
    split_points = group_by_key(
        (segment_key, point)
        for (segment_key, _), point_sets in plane.find_intersections(
            segments, segments_by_key(areas)
        ).items()
        for point in set().union(*point_sets)
    )
    edges = [
        (k[0], e)
        for k, (s,) in segments.items()
        for e in pairwise(sorted({*s, *split_points[k]}))
    ]
    midpoints = [
        tuple((Fraction(a) + Fraction(b)) / 2 for a, b in zip(*e)) for _, e in edges
    ]
    coverage = group_by_key(
        (k, (e, a))
        for (k, e), a in zip(edges, find_covering_polygons(midpoints, areas))
        if a
    )
    for key, shape in axes.items():
        covered_length = sum((dist(*edge) for edge, _ in coverage[key]), 0.0)
        yield key, plane.length(shape), covered_length, len(
            {a for _, area_keys in coverage[key] for a in area_keys}
        )


def _search(sources, get_neighbours):
    """Run a multi-source breadth-first search.

    Maps each reachable node to its hop count and the values of its nearest sources.
    """
    visited, frontier, hops = {}, {node: {value} for node, value in sources.items()}, 0
    while frontier:
        visited |= {node: (hops, values) for node, values in frontier.items()}
        next_frontier = group_by_key(
            (neighbour, values)
            for node, values in frontier.items()
            for neighbour in get_neighbours(node)
            if neighbour not in visited
        )
        frontier, hops = {
            node: set().union(*value_sets) for node, value_sets in next_frontier.items()
        }, hops + 1
    return visited


def water_axis_outlets(world):
    axes = {
        k: plane.points(shape)
        for k, shape in world.shapes("water_axes").items()
        if shape
    }
    keys_by_start = group_by_key(
        (plane.to_mm(points[0]), key) for key, points in axes.items()
    )
    keys_by_end = group_by_key(
        (plane.to_mm(points[-1]), key) for key, points in axes.items()
    )
    outlets = {
        k: k
        for k, points in axes.items()
        if set(keys_by_start[plane.to_mm(points[-1])]) <= {k}
    }
    nearest = _search(outlets, lambda key: keys_by_end[plane.to_mm(axes[key][0])])
    return [
        (k, nearest[k][0], min(nearest[k][1])) if k in nearest else (k, None, None)
        for k in axes
    ]


def _ends(shape):
    return {path[n][:2] for _, _, path in shape for n in (0, -1)}


def fill_contour_heights(world):
    shapes = world.shapes("contours")
    keys_by_end = group_by_key(
        (end, key) for key, shape in shapes.items() for end in _ends(shape)
    )
    known_heights = {
        k: plane.height(s) for k, s in shapes.items() if plane.height(s) is not None
    }
    nearest = _search(
        known_heights,
        lambda key: [other for end in _ends(shapes[key]) for other in keys_by_end[end]],
    )
    for key in shapes.keys() - known_heights.keys():
        if key in nearest:
            yield key, nearest[key][0], min(nearest[key][1]), len(nearest[key][1]) > 1
        elif shapes[key]:
            yield key, None, None, None


def intersecting_contours(world):
    shapes = world.shapes("contours")
    segments = segments_by_key(shapes)
    for (a, b), point_sets in plane.find_intersections(segments, segments).items():
        heights = plane.height(shapes[a]), plane.height(shapes[b])
        if max(map(len, point_sets)) > 1:
            yield a, b, "overlap", *heights
        elif set().union(*point_sets) - (_ends(shapes[a]) & _ends(shapes[b])):
            yield a, b, "crossing", *heights
        elif None not in heights and heights[0] != heights[1]:
            yield a, b, "joint", *heights


def merge_contour_pieces(world):
    pieces = {
        (key, part): (plane.height(shape), plane.to_2d(path))
        for key, shape in world.shapes("contours").items()
        if plane.height(shape) is not None
        for part, _, path in shape
    }
    ids_by_end = group_by_key(
        ((z, path[n]), piece_id)
        for piece_id, (z, path) in pieces.items()
        for n in (0, -1)
        if path[0] != path[-1]
    )
    for piece_ids in plane.components(
        pieces, (pair for pair in ids_by_end.values() if len(pair) == 2)
    ):
        z, paths = pieces[piece_ids[0]][0], [
            pieces[piece_id][1] for piece_id in piece_ids
        ]
        unmatched_ends = {
            path[n]
            for path in paths
            for n in (0, -1)
            if len(ids_by_end.get((z, path[n]), ())) != 2
        }
        vertex_count = sum(map(len, paths)) - len(paths) + 1
        length = sum(map(plane.path_length, paths))
        yield *min(piece_ids), z, len(piece_ids), vertex_count, length, len(
            unmatched_ends
        ) < 2


def contour_nesting(world):
    rings = {
        key: shape[0][2]
        for key, shape in world.shapes("contours").items()
        if len(shape) == 1
        and plane.height(shape) is not None
        and len(_ends(shape)) == 1
    }
    areas = {key: round(abs(plane.shoelace(path))) for key, path in rings.items()}
    keys = list(rings)
    enclosing_rings = group_by_key(
        (keys[i], (areas[keys[j]], keys[j]))
        for i, j in plane.find_candidate_pairs(
            [path[:1] for path in rings.values()], list(rings.values())
        )
        if areas[keys[j]] > areas[keys[i]]
        and plane.locate_point_in_ring(rings[keys[i]][0], pairwise(rings[keys[j]]))
        == "in"
    )
    for key, path in rings.items():
        ancestry = [key]
        while enclosing_rings[ancestry[-1]]:
            ancestry.append(min(enclosing_rings[ancestry[-1]])[1])
        parent = ancestry[1] if len(ancestry) > 1 else None
        height_diff = None if parent is None else path[0][2] - rings[parent][0][2]
        yield key, parent, height_diff, len(ancestry) - 1, ancestry[-1]


def _count_self_intersections(path):
    segments = list(pairwise(path))
    count = 0
    for i, j in plane.find_candidate_pairs(segments, segments):
        if i < j:
            is_adjacent = j == i + 1 or (
                j - i == len(segments) - 1 and path[0] == path[-1]
            )
            count += len(plane.meet(segments[i], segments[j])) > is_adjacent
    return count


def self_intersecting_lines(world):
    return [
        (layer, key, part, count)
        for layer in LAYERS[:5]
        for key, shape in world.shapes(layer).items()
        for part, _, path in shape
        if (
            count := _count_self_intersections(
                plane.remove_repeated_vertices(plane.to_2d(path))
            )
        )
    ]


def _check_ring_validity(rings):
    nondegenerate = {n: ring for n, ring in enumerate(rings) if len(set(ring)) > 2}
    segments = {n: list(pairwise(ring)) for n, ring in nondegenerate.items()}
    hole_vertices = [
        vertex
        for n, ring in nondegenerate.items()
        if n and 0 in nondegenerate
        for vertex in ring
    ]
    return {
        "collapsed_ring": len(nondegenerate) < len(rings),
        "self_intersection": any(
            map(_count_self_intersections, nondegenerate.values())
        ),
        "rings_cross": any(
            len(set().union(*s)) > 1
            for s in plane.find_intersections(segments, segments).values()
        ),
        "hole_outside": any(
            plane.locate_point_in_ring(vertex, segments[0]) == "out"
            for vertex in hole_vertices
        ),
    }


def invalid_polygons(world):
    return [
        (layer, key, part, problem)
        for layer in LAYERS[5:]
        for key, shape in world.shapes(layer).items()
        for part, rings in group_by_key(
            (n, plane.remove_repeated_vertices(plane.to_2d(p))) for n, _, p in shape
        ).items()
        for problem, has_problem in _check_ring_validity(rings).items()
        if has_problem
    ]


def validate_layers(world):
    for layer in LAYERS:
        for key, row in world.keyed(layer).items():
            shape = world.shapes(layer)[key]
            codes = [
                value for column, value in row.items() if column.startswith("valor_")
            ]
            problems = {
                "null_geometry": row["geometria"] is None,
                "empty": row["geometria"] and not shape,
                "no_z": shape and plane.height(shape) is None and layer != "structures",
                "repeated_vertex": any(a == b for a, b in plane.segments(shape)),
                "collapsed": any(
                    len(set(map(plane.to_mm, path))) == 1 for _, _, path in shape
                ),
                "missing_code": None in codes,
                "bad_code": any(
                    c is not None and not re.fullmatch("-?[0-9]", c) for c in codes
                ),
            }
            yield from (
                (layer, key, problem) for problem in problems if problems[problem]
            )


def _import_uploads(world, text_format):
    for key, row in world.keyed("connector_uploads").items():
        if row["text_format"] != text_format:
            continue
        parsed = parse_upload(row)
        if not parsed or row["srid"] != 5016:
            yield key, "wrong_srid" if parsed else "bad_geometry", *[None] * 6
            continue
        kind, shape = parsed
        labels = [
            a["label"].lower()
            for a in row["attrs"] or []
            if a and a["label"] is not None
        ]
        counts = (len(shape), len(plane.points(shape)))
        has_z = plane.height(shape) is not None
        yield key, "loaded", kind, *counts, has_z, plane.length(shape), labels


def import_connectors_wkt(world):
    return _import_uploads(world, "wkt")


def import_connectors_geojson(world):
    return _import_uploads(world, "geojson")
