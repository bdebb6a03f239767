"""Planar geometry on coordinate tuples, using exact arithmetic."""

from collections import defaultdict
from fractions import Fraction
from itertools import pairwise
from math import dist

import numpy as np


def extract_paths(geometry):
    """Return each path of a geometry as ``(part, ring, [(x, y, z), ...])``."""
    return [
        (part, ring, [(v["x"], v["y"], v["z"]) for v in path])
        for part, rings in enumerate(geometry["parts"] if geometry else [])
        for ring, path in enumerate(rings)
    ]


def points(shape):
    return [vertex for _, _, path in shape for vertex in path]


def to_2d(path):
    return [vertex[:2] for vertex in path]


def segments(shape):
    return [pair for _, _, path in shape for pair in pairwise(to_2d(path))]


def path_length(path):
    return sum((dist(*pair) for pair in pairwise(to_2d(path))), 0.0)


def length(shape):
    return sum((path_length(path) for _, _, path in shape), 0.0)


def height(shape):
    return shape[0][2][0][2] if shape else None


def bounding_box(vertices):
    xs = [v[0] for v in vertices]
    ys = [v[1] for v in vertices]
    return min(xs), min(ys), max(xs), max(ys)


def to_mm(vertex):
    return round(vertex[0] * 1000), round(vertex[1] * 1000)


def remove_repeated_vertices(path):
    return [v for n, v in enumerate(path) if n == 0 or v[:2] != path[n - 1][:2]]


def exact(point):
    return tuple(
        value if isinstance(value, int) else Fraction(value) for value in point[:2]
    )


def turn(a, b, c):
    (ax, ay), (bx, by), (cx, cy) = exact(a), exact(b), exact(c)
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def on_segment(point, a, b):
    return all(
        min(a[n], b[n]) <= point[n] <= max(a[n], b[n]) for n in (0, 1)
    ) and not turn(a, b, point)


def meet(first, second):
    """Return the intersection of two segments: no points, one point, or an overlap's endpoints."""
    endpoints = {p for p in first if on_segment(p, *second)}
    endpoints |= {p for p in second if on_segment(p, *first)}
    if endpoints:
        return endpoints
    start_cross = turn(*second, first[0])
    end_cross = turn(*second, first[1])
    if (
        start_cross * end_cross >= 0
        or turn(*first, second[0]) * turn(*first, second[1]) >= 0
    ):
        return set()
    ratio = Fraction(start_cross) / (start_cross - end_cross)
    return {
        tuple(a + ratio * (b - a) for a, b in zip(exact(first[0]), exact(first[1])))
    }


def squared_distance(point, a, b, number=exact):
    (px, py), (ax, ay), (bx, by) = number(point), number(a), number(b)
    dot = (px - ax) * (bx - ax) + (py - ay) * (by - ay)
    length_sq = (bx - ax) ** 2 + (by - ay) ** 2
    if dot <= 0:
        return (px - ax) ** 2 + (py - ay) ** 2
    if dot >= length_sq:
        return (px - bx) ** 2 + (py - by) ** 2
    return ((bx - ax) * (py - ay) - (by - ay) * (px - ax)) ** 2 / length_sq


def distance(point, a, b):
    return squared_distance(point, a, b, number=lambda v: v[:2]) ** 0.5


def shape_distance(first, second):
    """Return the minimum distance between two lists of segments."""
    if any(meet(first[i], second[j]) for i, j in find_candidate_pairs(first, second)):
        return 0.0
    return min(
        distance(point, *segment)
        for source, target in ((first, second), (second, first))
        for point in {endpoint for pair in source for endpoint in pair}
        for segment in target
    )


def locate_point_in_ring(point, ring_segments):
    """Classify a point as 'on', 'in' or 'out' relative to a ring, using the even-odd rule."""
    y = float(point[1])
    inside = False
    for a, b in ring_segments:
        if min(a[1], b[1]) - 1 <= y <= max(a[1], b[1]) + 1:
            if on_segment(point, a, b):
                return "on"
            if (a[1] > point[1]) != (b[1] > point[1]):
                inside ^= (turn(a, b, point) > 0) == (b[1] > a[1])
    return "in" if inside else "out"


def in_polygon(point, shape):
    parts = {part for part, _, _ in shape}
    return any(
        locate_point_in_ring(point, segments([p for p in shape if p[0] == n])) != "out"
        for n in parts
    )


def shoelace(ring):
    return sum(turn(ring[0], a, b) for a, b in pairwise(ring)) / Fraction(2)


def find_candidate_pairs(left, right, margin=0.0):
    """Yield index pairs of vertex lists whose bounding boxes are within ``margin`` of each other.

    Groups the left items into bands by x coordinate and tests every pair within each band.
    """
    if not left or not right:
        return
    right_bounds = np.array([bounding_box(item) for item in right], float)
    bands = defaultdict(list)
    for left_index, item in enumerate(left):
        bounds = tuple(map(float, bounding_box(item)))
        bands[0 if len(left) < 500 else f"{bounds[0]:.3e}"].append((left_index, bounds))
    for band in bands.values():
        band_xmin = min(b[0] for _, b in band) - margin
        band_xmax = max(b[2] for _, b in band) + margin
        right_indexes = np.flatnonzero(
            (right_bounds[:, 0] <= band_xmax) & (right_bounds[:, 2] >= band_xmin)
        )
        x0, y0, x1, y1 = np.ascontiguousarray(right_bounds[right_indexes].T)
        for left_index, (west, south, east, north) in band:
            mask = (x0 <= east + margin) & (x1 >= west - margin)
            mask &= (y0 <= north + margin) & (y1 >= south - margin)
            for right_index in right_indexes[mask].tolist():
                yield left_index, right_index


def find_intersections(left, right):
    """Find the intersections between two dicts of segment lists.

    Maps each key pair to a list of point sets, one per pair of intersecting segments.
    """
    a, b = (
        [(k, s) for k, items in side.items() for s in items] for side in (left, right)
    )
    intersections = defaultdict(list)
    for i, j in find_candidate_pairs([s for _, s in a], [s for _, s in b]):
        if (left is not right or a[i][0] < b[j][0]) and (
            common_points := meet(a[i][1], b[j][1])
        ):
            intersections[a[i][0], b[j][0]].append(common_points)
    return intersections


def snap(shape, targets, tolerance=0.01):
    """Snap a shape to the target points.

    Returns the snapped shape and the counts of vertices inserted, moved and changed only in z.
    """
    min_z = {}
    for x, y, z in targets:
        min_z[x, y] = min(z, min_z.get((x, y), z))
    pending_targets = list(min_z)
    tolerance_sq = Fraction(tolerance) ** 2
    old_paths = [path for _, _, path in shape]
    positions = [
        (n, pos) for n, path in enumerate(old_paths) for pos in range(len(path))
    ]
    vertices_by_target = defaultdict(list)
    vertices = [[old_paths[n][pos]] for n, pos in positions]
    for i, j in find_candidate_pairs(
        [[t] for t in pending_targets], vertices, 2 * tolerance
    ):
        vertex = old_paths[positions[j][0]][positions[j][1]]
        vertices_by_target[pending_targets[i]].append(
            (squared_distance(pending_targets[i], vertex, vertex), positions[j])
        )
    targets_by_vertex = defaultdict(list)
    for target, candidates in vertices_by_target.items():
        if min(candidates)[0] < tolerance_sq:
            targets_by_vertex[min(candidates)[1]].append((min(candidates)[0], target))
    new_paths = [list(path) for path in old_paths]
    for (n, pos), candidates in targets_by_vertex.items():
        target = min(candidates)[1]
        pending_targets.remove(target)
        new_paths[n][pos] = (*target, min_z[target])
        if pos == 0 and old_paths[n][0][:2] == old_paths[n][-1][:2]:
            new_paths[n][-1] = new_paths[n][0]
    vertex_pairs = [
        (a, b)
        for before, after in zip(old_paths, new_paths)
        for a, b in zip(before, after)
    ]
    moved_count = sum(a[:2] != b[:2] for a, b in vertex_pairs)
    z_changed_count = sum(a[:2] == b[:2] and a != b for a, b in vertex_pairs)
    positions = [(n, pos) for n, pos in positions if pos + 1 < len(new_paths[n])]
    edges_by_target = defaultdict(list)
    edges = [new_paths[n][pos : pos + 2] for n, pos in positions]
    for i, j in find_candidate_pairs(
        [[t] for t in pending_targets], edges, 2 * tolerance
    ):
        edges_by_target[pending_targets[i]].append(
            (squared_distance(pending_targets[i], *edges[j]), positions[j])
        )
    inserts = []
    for target, candidates in edges_by_target.items():
        distance_sq, (n, pos) = min(candidates)
        if distance_sq < tolerance_sq:
            (ax, ay), (bx, by), (x, y) = (
                exact(new_paths[n][pos]),
                exact(new_paths[n][pos + 1]),
                exact(target),
            )
            inserts.append(
                (n, pos, (x - ax) * (bx - ax) + (y - ay) * (by - ay), target)
            )
    for n, pos, _, target in sorted(inserts, reverse=True):
        new_paths[n].insert(pos + 1, (*target, min_z[target]))
    snapped = [(part, ring, path) for (part, ring, _), path in zip(shape, new_paths)]
    return snapped, (len(inserts), moved_count, z_changed_count)


def components(nodes, edges):
    """Return the connected components of a graph as lists of nodes."""
    component_by_node = {node: [node] for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger.extend(smaller)
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(members): members for members in component_by_node.values()}.values()
    )
