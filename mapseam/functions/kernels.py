"""Partition-local graph traversal kernels for ``mapInArrow``.

Column expressions cannot follow links between rows, and using self-joins costs a shuffle
for every pointer-doubling iteration. Spark partitions and sorts the rows; each kernel
then traverses the links within a bounded chunk.

This module is pickled by value for the workers, so it must not import from this package.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

Batches = Iterator[pa.RecordBatch]

# Target number of rows that a task buffers before processing them.
CHUNK_ROWS = 200_000
# Rows with point lists can be arbitrarily large, and processing them makes several copies.
CHUNK_BYTES = 8 << 20


def label_components(batches: Batches, chunk_rows: int = CHUNK_ROWS) -> Batches:
    """Label connected components per chunk: edges ``a, b, rank_a, rank_b`` to ``node, component``.

    Each component is identified by its lowest-ranked node.
    """
    for chunk in rebatch_by_key(batches, ("rank_a", "rank_b"), chunk_rows):
        encoded = pa.concat_arrays(
            [*chunk["a"].chunks, *chunk["b"].chunks]
        ).dictionary_encode()
        endpoints = encoded.indices.to_numpy()
        ranks = np.empty(len(encoded.dictionary), np.int64)
        ranks[endpoints] = np.concatenate(columns_to_numpy(chunk, "rank_a", "rank_b"))
        order = np.argsort(ranks)
        nodes = encoded.dictionary.take(order)
        roots = component_roots(len(nodes), *np.split(np.argsort(order)[endpoints], 2))
        yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})


def spread_routes(batches: Batches, chunk_rows: int = CHUNK_ROWS) -> Batches:
    """Propagate known routes within each chunk, using multi-source Dijkstra on reversed edges.

    A row ``node, via, hops`` is a weighted edge. A row with a null ``via`` is a route of length
    ``hops`` from its node to a sink with the given ``value``. Edges pass through unchanged.
    """
    for chunk in rebatch_by_key(batches, ("node", "via"), chunk_rows):
        edges, routes = chunk.filter(chunk["via"].is_valid()), chunk.filter(
            chunk["via"].is_null()
        )
        incoming_edges = defaultdict(list)
        for via, *edge in zip(
            *(edges[name].to_pylist() for name in ("via", "node", "hops"))
        ):
            incoming_edges[via].append(edge)
        queue = sorted(
            zip(*(routes[name].to_pylist() for name in ("hops", "value", "node")))
        )
        shortest_routes = {}
        while queue:
            hops, value, node = heapq.heappop(queue)
            if node not in shortest_routes:
                shortest_routes[node] = {"node": node, "hops": hops, "value": value}
                for source, edge_hops in incoming_edges.get(node, ()):
                    heapq.heappush(queue, (hops + edge_hops, value, source))
        yield from edges.to_batches()
        yield pa.RecordBatch.from_pylist(list(shortest_routes.values()), chunk.schema)


def label_trails(batches: Batches, chunk_rows: int = CHUNK_ROWS) -> Batches:
    """Label the trails (sections of face boundary) on both sides of each half-edge.

    Input must be sorted by node and then anticlockwise. The corner to the right of a
    half-edge is the corner to the left of its clockwise neighbour, and its boundary continues
    on the left of the twin. A half-edge whose twin is in another chunk is flagged ``loose``.

    One row per connected component has a ``probe``: the leftmost vertex whose edges all lead
    east, and the trail at that vertex. Probed trails and trails with a loose half-edge get
    negative ids. Every other trail is the complete shell of a face. Backward half-edges are
    returned only if they are loose or have a probe. If the input has no ``points`` column, no
    probes are generated and the ids serve only to distinguish trails.
    """
    for chunk in rebatch_by_key(batches, ("x", "y"), chunk_rows, CHUNK_BYTES):
        columns = columns_to_numpy(
            chunk, "x", "y", "angle", "serial", "x1", "y1", "angle1", "backward"
        )
        is_first = run_start_mask(*columns[:3])
        x, y, angle, serial, *chain_key, backward = (
            column[is_first] for column in columns
        )
        twin = _match_duplicate_rows(*chain_key)
        clockwise = _previous_in_run(run_start_mask(x, y))
        has_twin = twin >= 0
        left = component_roots(len(x), clockwise[has_twin], twin[has_twin])
        right = left[clockwise]
        candidate_edges = candidate_x = candidate_y = west_on_left = np.empty(
            0, np.int64
        )
        if "points" in chunk.column_names:
            points = chunk["points"].filter(is_first).combine_chunks()
            candidate_edges, candidate_x, candidate_y, west_on_left = (
                _find_leftmost_vertices(x, y, angle, clockwise, points)
            )
        component = component_roots(len(x), left, right)[left[candidate_edges]]
        order = np.lexsort((candidate_y, candidate_x))
        leftmost = order[np.unique(component[order], return_index=True)[1]]
        probed_trails = np.where(
            west_on_left, left[candidate_edges], right[candidate_edges]
        )[leftmost]
        unresolved_trails = np.r_[left[~has_twin], right[~has_twin], probed_trails]
        serial[unresolved_trails] = ~serial[unresolved_trails]
        probes = pa.StructArray.from_arrays(
            [candidate_x[leftmost], candidate_y[leftmost], serial[probed_trails]],
            ["x", "y", "trail"],
        )
        half_edge_idx = np.cumsum(is_first) - 1
        probe_idx = np.full(len(is_first), -1)
        probe_idx[np.flatnonzero(is_first)[candidate_edges[leftmost]]] = np.arange(
            len(leftmost)
        )
        labels = {
            "on_left": serial[left],
            "on_right": serial[right],
            "loose": ~has_twin,
        }
        for name, values in labels.items():
            chunk = chunk.append_column(name, pa.array(values[half_edge_idx]))
        chunk = chunk.append_column("is_copy", pa.array(~is_first))
        chunk = chunk.append_column(
            "probe", probes.take(pa.array(probe_idx, mask=probe_idx < 0))
        )
        yield from chunk.filter(
            ~(backward & has_twin)[half_edge_idx] | (probe_idx >= 0)
        ).to_batches()


def _find_leftmost_vertices(
    x: np.ndarray,
    y: np.ndarray,
    angle: np.ndarray,
    clockwise: np.ndarray,
    points: pa.Array,
) -> list[np.ndarray]:
    """Find the nodes and interior vertices that are local minima in ``(x, y)`` order.

    For each, return an incident half-edge, ``x``, ``y``, and whether west is on that edge's left.
    """
    node_starts = np.flatnonzero(run_start_mask(x, y))
    node_edges = clockwise[node_starts][
        (angle[node_starts] > -1) & (angle[clockwise[node_starts]] <= 1)
    ]
    vertex_x, vertex_y = (axis.to_numpy() for axis in points.flatten().flatten())
    edge_idx = np.repeat(np.arange(len(points)), points.value_lengths().fill_null(0))
    dx = np.diff(vertex_x).astype(float)
    dy = np.diff(vertex_y).astype(float)
    is_ascending = np.where(dx == 0, dy, dx) > 0
    minima = (
        np.flatnonzero(
            ~is_ascending[:-1] & is_ascending[1:] & (edge_idx[:-2] == edge_idx[2:])
        )
        + 1
    )
    turns_right = dx[minima - 1] * dy[minima] < dy[minima - 1] * dx[minima]
    node_minima = (
        node_edges,
        x[node_edges],
        y[node_edges],
        np.ones(len(node_edges), bool),
    )
    interior_minima = edge_idx[minima], vertex_x[minima], vertex_y[minima], turns_right
    return [np.concatenate(pair) for pair in zip(node_minima, interior_minima)]


def close_rings(batches: Batches, units_per_metre: int) -> Batches:
    """Assemble the half-edges of each face into simple closed rings, with the shell first.

    Input must be sorted by face. Leaving each node by the next edge anticlockwise from the
    incoming edge separates rings that touch there. It also makes a dangling edge double
    back on itself, which is how dangles are detected and dropped.
    """
    for chunk in rebatch_by_key(batches, ("face_id",), CHUNK_ROWS, CHUNK_BYTES):
        column_names = ("face_id", "x", "y", "angle", "to_x", "to_y", "to_angle")
        face_ids, x, y, angle, to_x, to_y, to_angle = columns_to_numpy(
            chunk, *column_names
        )
        num_edges = len(face_ids)
        node_keys = np.tile(face_ids, 2), np.r_[to_x, x], np.r_[to_y, y]
        angular_order = np.lexsort((np.r_[to_angle, angle], *node_keys[::-1]))
        clockwise = np.empty(2 * num_edges, np.int64)
        clockwise[angular_order] = angular_order[
            _previous_in_run(run_start_mask(*(key[angular_order] for key in node_keys)))
        ]
        previous = clockwise[num_edges:] % num_edges
        index = np.arange(num_edges)
        ring_ids = component_roots(num_edges, index, previous)
        _, rank = _find_chain_heads(np.where(ring_ids == index, index, previous))
        order = np.lexsort((rank, ring_ids))
        order = order[to_angle[previous[order]] != angle[order]]
        if len(order):
            chains = chunk["points"].combine_chunks().take(order)
            yield _build_polygons(
                face_ids[order], ring_ids[order], chains, units_per_metre
            )


def order_pieces(batches: Batches) -> Batches:
    """Rank the pieces of each line in traversal order, keeping each piece's entry endpoint.

    Input has one row per endpoint, sorted by line, with both endpoints of a piece adjacent.
    A line starts at its first unconnected endpoint; a closed loop starts at its first endpoint.
    """
    for chunk in rebatch_by_key(batches, ("line",), CHUNK_ROWS):
        line_ids, x, y, is_connected = columns_to_numpy(chunk, "line", "x", "y", "sewn")
        is_first = run_start_mask(line_ids)
        index = np.arange(len(line_ids))
        line_ids = np.cumsum(is_first) - 1
        match_idx = _match_duplicate_rows(
            line_ids, x, y, np.where(is_connected, -1, index)
        )
        starts = np.lexsort((is_connected, line_ids))[is_first]
        previous = np.where(is_connected, match_idx ^ 1, index)
        previous[starts] = starts
        head, rank = _find_chain_heads(previous)
        entry_points = chunk.append_column("rank", pa.array(rank)).filter(
            head == starts[line_ids]
        )
        yield from entry_points.to_batches()


def _build_polygons(
    face_ids: np.ndarray, ring_ids: np.ndarray, chains: pa.Array, unit: int
) -> pa.RecordBatch:
    """Build each face's rings and measurements, in metres, from point chains in ring order."""
    is_ring_start = run_start_mask(ring_ids)
    offsets = chains.offsets.to_numpy()
    # Consecutive chains share an endpoint, so only a ring's first chain keeps its start point.
    x, y = (
        np.delete(axis.to_numpy(), offsets[:-1][~is_ring_start])
        for axis in chains.flatten().flatten()
    )
    starts = (offsets[:-1] - np.cumsum(~is_ring_start))[is_ring_start]
    dx, dy = (np.diff(axis, prepend=axis[0]) / unit for axis in (x, y))
    dx[starts] = dy[starts] = 0
    relative_x = (x - np.repeat(x[starts], np.diff(starts, append=len(x)))) / unit
    area = np.add.reduceat((relative_x - dx / 2) * dy, starts)
    points = pa.StructArray.from_arrays(
        [x / unit, y / unit, pa.nulls(len(x), pa.float64())], "xyz"
    )
    face_ids = face_ids[is_ring_start]
    rings = _to_list_array(starts, points).take(np.lexsort((-area, face_ids)))
    shells = np.flatnonzero(run_start_mask(face_ids))
    return pa.record_batch(
        {
            "face_id": face_ids[shells],
            "area": np.add.reduceat(area, shells),
            "perimeter": np.add.reduceat(np.hypot(dx, dy), starts[shells]),
            "xmin": np.minimum.reduceat(x, starts[shells]) / unit,
            "ymin": np.minimum.reduceat(y, starts[shells]) / unit,
            "rings": _to_list_array(shells, rings),
        }
    )


def rebatch_by_key(
    batches: Batches,
    keys: Sequence[str],
    target_rows: int,
    target_bytes: float = math.inf,
) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables near a target size, without splitting a key group."""
    buffer, row_count, byte_count = [], 0, 0
    for batch in batches:
        if batch.num_rows and (
            row_count + batch.num_rows >= target_rows
            or byte_count + batch.nbytes >= target_bytes
        ):
            split_idx = np.flatnonzero(run_start_mask(*columns_to_numpy(batch, *keys)))[
                -1
            ]
            if split_idx:
                yield pa.Table.from_batches([*buffer, batch.slice(0, split_idx)])
                buffer = []
                row_count = 0
                byte_count = 0
                batch = batch.slice(split_idx)
        buffer.append(batch)
        row_count = row_count + batch.num_rows
        byte_count = byte_count + batch.nbytes
    if row_count:
        yield pa.Table.from_batches(buffer)


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def _to_list_array(starts: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.r_[starts, len(values)].astype(np.int32), values)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal keys."""
    return np.r_[True, np.logical_or.reduce([key[1:] != key[:-1] for key in keys])]


def _previous_in_run(is_start: np.ndarray) -> np.ndarray:
    """Return each row's predecessor index, wrapping from the first row of a run to its last."""
    previous = np.arange(len(is_start)) - 1
    starts = np.flatnonzero(is_start)
    previous[starts] = np.r_[starts[1:], len(is_start)] - 1
    return previous


def _match_duplicate_rows(*keys: np.ndarray) -> np.ndarray:
    """Return the index of each row's duplicate, or -1. Assumes each key occurs at most twice."""
    order = np.lexsort(keys)
    duplicates = np.flatnonzero(~run_start_mask(*(key[order] for key in keys)))
    match_idx = np.full(len(order), -1)
    match_idx[order[duplicates]], match_idx[order[duplicates - 1]] = (
        order[duplicates - 1],
        order[duplicates],
    )
    return match_idx


def _find_chain_heads(previous: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find each row's chain head and its distance by pointer doubling. A head points to itself."""
    distance = (previous != np.arange(len(previous))).astype(np.int64)
    for _ in range(len(previous).bit_length()):
        jump_distance = distance[previous]
        if not jump_distance.any():
            break
        distance = distance + jump_distance
        previous = previous[previous]
    return previous, distance


def component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component, given undirected edges ``src-dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(
            roots, np.maximum(src, dst), np.minimum(src, dst).astype(np.int64)
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


cloudpickle.register_pickle_by_value(sys.modules[__name__])
