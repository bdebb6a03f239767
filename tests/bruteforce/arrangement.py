"""Planar arrangement of lines with integer coordinates, and its faces."""

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from math import hypot

from tests.bruteforce import plane


@dataclass
class Face:
    rings: list
    owners: set

    @property
    def area(self):
        return float(sum(map(plane.shoelace, self.rings)))

    @property
    def perimeter(self):
        return sum(edge_length(edge) for ring in self.rings for edge in pairwise(ring))


def edge_length(edge):
    (ax, ay), (bx, by) = edge
    return hypot(bx - ax, by - ay)


class Arrangement:
    """Planar graph built from a dict of paths.

    ``edges`` maps each noded edge to the keys of the paths that contain it.
    """

    def __init__(self, paths):
        keys_by_segment = defaultdict(set)
        for key, path in paths.items():
            for endpoints in pairwise(plane.remove_repeated_vertices(path)):
                keys_by_segment[tuple(sorted(endpoints))].add(key)
        segments = list(keys_by_segment)
        nodes = [set(segment) for segment in segments]
        for i, j in plane.find_candidate_pairs(segments, segments):
            if i < j:
                intersection = plane.meet(segments[i], segments[j])
                nodes[i] |= intersection
                nodes[j] |= intersection
        self.edges = defaultdict(set)
        for segment, segment_nodes in zip(segments, nodes):
            for edge in pairwise(sorted(segment_nodes)):
                self.edges[edge] |= keys_by_segment[segment]

    @cached_property
    def dangles(self):
        adjacency = _neighbours(self.edges)
        stack, pruned_edges = list(adjacency), set()
        while stack:
            node = stack.pop()
            if len(adjacency[node]) == 1:
                neighbour = adjacency[node].pop()
                adjacency[neighbour].remove(node)
                pruned_edges.add(tuple(sorted((node, neighbour))))
                stack.append(neighbour)
        return pruned_edges

    @cached_property
    def bridges(self):
        bridge_edges = set()
        for walk in _trace_boundary_walks(self.edges):
            half_edges = set(pairwise(walk))
            bridge_edges |= {
                (a, b) for a, b in half_edges if a < b and (b, a) in half_edges
            }
        return bridge_edges

    @cached_property
    def faces(self):
        walks = _trace_boundary_walks(self.edges.keys() - self.bridges)
        rings = [ring for walk in walks for ring in _split_into_simple_rings(walk)]
        areas = [plane.shoelace(ring) for ring in rings]
        shells = [n for n, area in enumerate(areas) if area > 0]
        holes = [n for n, area in enumerate(areas) if area < 0]
        enclosing_shells = defaultdict(list)
        midpoints = [
            tuple(Fraction(a + b, 2) for a, b in zip(*rings[n][:2])) for n in holes
        ]
        for i, j in plane.find_candidate_pairs(
            [[p] for p in midpoints], [rings[n] for n in shells]
        ):
            if (
                plane.locate_point_in_ring(midpoints[i], pairwise(rings[shells[j]]))
                == "in"
            ):
                enclosing_shells[holes[i]].append(shells[j])
        rings_by_shell = {n: [rings[n]] for n in shells}
        for hole, candidates in enclosing_shells.items():
            rings_by_shell[min(candidates, key=areas.__getitem__)].append(rings[hole])
        return [
            Face(
                face,
                {
                    k
                    for r in face
                    for e in pairwise(r)
                    for k in self.edges[tuple(sorted(e))]
                },
            )
            for face in rings_by_shell.values()
        ]


def _neighbours(edges):
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    return adjacency


def _pseudo_angle(origin, target):
    dx = target[0] - origin[0]
    dy = target[1] - origin[1]
    ratio = Fraction(dx) / (abs(dx) + abs(dy))
    return 1 - ratio if dy >= 0 else 3 + ratio


def _trace_boundary_walks(edges):
    next_half_edge = {}
    for node, neighbours in _neighbours(edges).items():
        if len(neighbours) > 2:
            neighbours.sort(key=lambda neighbour: _pseudo_angle(node, neighbour))
        for n, neighbour in enumerate(neighbours):
            next_half_edge[neighbour, node] = node, neighbours[n - 1]
    for half_edge in list(next_half_edge):
        walk = [half_edge[0]]
        while half_edge in next_half_edge:
            walk.append(half_edge[1])
            half_edge = next_half_edge.pop(half_edge)
        if len(walk) > 1:
            yield walk


def _split_into_simple_rings(walk):
    stack, index_by_node = [], {}
    for node in walk:
        if node in index_by_node:
            cycle = stack[index_by_node[node] :]
            yield [*cycle, node]
            del stack[index_by_node[node] :]
            for cycle_node in cycle:
                del index_by_node[cycle_node]
        index_by_node[node] = len(stack)
        stack.append(node)
