"""Per-task spatial searches for ``mapInArrow`` that avoid all-pairs comparisons.

Spark partitions the rows spatially and sorts them. A plane sweep then finds segment intersections
in each dense cell, and a segment tree finds the first line hit by each ray in a tile.

Like ``kernels``, this module is pickled by value for the workers.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from mapseam.functions.kernels import (
    CHUNK_BYTES,
    CHUNK_ROWS,
    Batches,
    columns_to_numpy,
    run_start_mask,
)

# Enough fractional bits to distinguish any two distinct rationals that occur in a sweep.
_EXACT_BITS = 128
# Searching a chain's segments uses many times the memory of its points, so keep chunks small.
_PIECE_BYTES = CHUNK_BYTES // 4


def cut_crowds(batches: Batches, keys: Sequence[str], units_per_step: int) -> Batches:
    """Yield ``stroke, pos, x, y`` for each intersection in the interior of a segment.

    Rows must be sorted by ``keys``, which identify a square cell with origin ``west, south``
    and side ``size``. Segment coordinates are whole grid steps, smaller endpoint first. Only
    points in the cell are returned, scaled by ``units_per_step`` and floored.
    """
    for _, chunks in _iter_groups(batches, keys, CHUNK_ROWS):
        cell = pa.concat_tables(chunks)
        west, south, size = (
            cell[name][0].as_py() for name in ("west", "south", "size")
        )
        origin = np.floor([west, south]).astype(np.int64) - 1
        endpoints = np.column_stack(columns_to_numpy(cell, "x1", "y1", "x2", "y2"))
        segments = endpoints.astype(np.int64) - np.tile(origin, 2)
        splits = [
            (index, x * units_per_step // divisor, y * units_per_step // divisor)
            for (x, y, divisor), indices in Sweep(
                segments.tolist(), math.ceil(size) + 3
            )
            for index in indices
        ]
        index, x, y = (
            np.array(splits, np.int64).reshape(-1, 3) + [0, *origin * units_per_step]
        ).T
        result = cell.select(["stroke", "pos"]).take(index)
        yield from result.append_column("x", [x]).append_column("y", [y]).to_batches()


class _ActiveSegment(NamedTuple):
    """A segment on the sweep line. Its points satisfy ``dx * y - dy * x == offset``."""

    slope: float
    number: int
    dx: int
    dy: int
    offset: int
    last_event: tuple[int, int]


class Sweep:
    """Bentley-Ottmann sweep over segments clipped to a square at the origin.

    Yields each intersection strictly inside the square as the integers ``x, y, divisor``, with
    the indices of the segments that neither start nor end there. All segments through a point
    share one event, so the running time is output-sensitive. The arithmetic is exact.
    """

    def __init__(self, segments: Iterable[Sequence[int]], size: int) -> None:
        self._size = size
        self._queue = []
        self._events = {}
        for index, (x1, y1, x2, y2) in enumerate(segments):
            dx, dy = x2 - x1, y2 - y1
            scale = max(dx, 1) * max(abs(dy), 1)
            t_min, t_max = 0, scale
            for start, delta in ((x1, dx), (y1, dy)):
                if delta:
                    low, high = sorted(
                        (-start * scale // delta, (size - start) * scale // delta)
                    )
                    t_min, t_max = max(t_min, low), min(t_max, high)
            if t_min < t_max:
                first = self._schedule(
                    x1 * scale + dx * t_min, y1 * scale + dy * t_min, scale
                )
                last = self._schedule(
                    x1 * scale + dx * t_max, y1 * scale + dy * t_max, scale
                )
                slope = (dy << _EXACT_BITS) // dx if dx else math.inf
                segment = _ActiveSegment(slope, index, dx, dy, dx * y1 - dy * x1, last)
                self._events[first][1].append(segment)

    def __iter__(self) -> Iterator[tuple[tuple[int, int, int], list[int]]]:
        active: list[_ActiveSegment] = []
        while self._queue:
            event = heappop(self._queue)
            (x, y, divisor), starting = self._events.pop(event)

            def compare_to_event(segment: _ActiveSegment) -> int:
                return segment.dy * x + segment.offset * divisor - segment.dx * y

            low = bisect_left(active, 0, key=compare_to_event)
            high = bisect_right(active, 0, low, key=compare_to_event)
            continuing = [
                segment for segment in active[low:high] if segment.last_event != event
            ]
            active[low:high] = outgoing = sorted(continuing + starting)
            if continuing and 0 < min(x, y) and max(x, y) < self._size * divisor:
                yield (x, y, divisor), [segment.number for segment in continuing]
            for boundary in {low, low + len(outgoing)} - {0, len(active)}:
                self._watch(active[boundary - 1], active[boundary])

    def _watch(self, lower: _ActiveSegment, upper: _ActiveSegment) -> None:
        """Schedule the intersection of newly adjacent segments if they cross before either ends."""
        divisor = lower.dy * upper.dx - upper.dy * lower.dx
        if divisor > 0:
            x = upper.offset * lower.dx - lower.offset * upper.dx
            y = upper.offset * lower.dy - lower.offset * upper.dy
            if _event_at(x, y, divisor) < min(lower.last_event, upper.last_event):
                self._schedule(x, y, divisor)

    def _schedule(self, *point: int) -> tuple[int, int]:
        event = _event_at(*point)
        if event not in self._events:
            self._events[event] = point, []
            heappush(self._queue, event)
        return event


def _event_at(x: int, y: int, divisor: int) -> tuple[int, int]:
    return (x << _EXACT_BITS) // divisor, (y << _EXACT_BITS) // divisor


def cast_rays(batches: Batches, chunk_rows: int = CHUNK_ROWS) -> Batches:
    """Cast a ray west from each probe and yield the first trail hit as ``wall, y, probe, hit``.

    Rows must be sorted by map strip, which has its origin at ``wall, south`` and ends below
    ``north``. In each strip, the probes ``x, y, trail`` precede the chains of ``points`` that may
    intersect it. A ray that reaches the west boundary (``wall``) has a null hit. Rows with a null
    probe give a chain's crossing of that boundary and the trail above it. Only the nearest
    crossing below each ray without a hit, and the topmost crossing, are emitted.
    """
    results = []
    for (wall, south, north), chunks in _iter_groups(
        batches, ("wall", "south", "north"), chunk_rows
    ):
        probes, rays = [np.empty((3, 0), np.int64)], None
        for chunk in chunks:
            num_probes = len(chunk) - chunk["trail"].null_count
            if num_probes:
                probes.append(
                    np.stack(columns_to_numpy(chunk[:num_probes], "x", "y", "trail"))
                )
            if num_probes < len(chunk):
                rays = rays or _Rays(*np.hstack(probes), wall, south, north)
                rays.meet(_Edges.of(chunk[num_probes:], wall, south))
        results.append(
            (rays or _Rays(*np.hstack(probes), wall, south, north)).outcome()
        )
        if len(results) > 64 or sum(map(len, results)) >= chunk_rows:
            yield pa.concat_batches(results)
            results = []
    yield from results


class _Edges(NamedTuple):
    """Segments with their lower endpoint first, and the trails to their left and right."""

    x1: np.ndarray
    y1: np.ndarray
    x2: np.ndarray
    y2: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def of(cls, chains: pa.Table, wall: int, south: int) -> _Edges:
        points = chains["points"].combine_chunks()
        x, y = (axis.to_numpy() for axis in points.flatten().flatten())
        x = (x - wall).astype(float)
        y = (y - south).astype(float)
        chain = np.repeat(np.arange(len(points)), np.diff(points.offsets))
        start = np.flatnonzero(chain[1:] == chain[:-1])
        flip = (y[start] > y[start + 1]).astype(int)
        low, high = start + flip, start + 1 - flip
        sides = np.stack(columns_to_numpy(chains, "on_left", "on_right"))
        chain = chain[start]
        return cls(
            x[low], y[low], x[high], y[high], sides[flip, chain], sides[1 - flip, chain]
        )

    def at(self, edge_ids: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return each segment's x at ``y``, as complex numbers that sort from west to east.

        The imaginary part is dx/dy, which breaks ties between segments that share a start point.
        """
        x1, y1 = self.x1[edge_ids], self.y1[edge_ids]
        inverse_slope = (self.x2[edge_ids] - x1) / (self.y2[edge_ids] - y1)
        return x1 + (y - y1) * inverse_slope + 1j * inverse_slope


class _Rays:
    """Tracks each ray's nearest hit and the nearest west-boundary crossing below it."""

    def __init__(
        self,
        x: np.ndarray,
        y: np.ndarray,
        trail: np.ndarray,
        wall: int,
        south: int,
        north: int,
    ) -> None:
        order = np.argsort(y)
        self._wall = wall
        self._south = south
        self._height = north - south
        self._trail = trail[order]
        self._x = (x[order] - wall).astype(float)
        self._y = (y[order] - south).astype(float)
        self._nearest = np.full(len(x), -1 + 0j)
        self._hit = np.zeros(len(x), np.int64)
        self._crossing = np.full(len(x) + 1, -1.0)
        self._above = np.zeros(len(x) + 1, np.int64)

    def meet(self, edges: _Edges) -> None:
        """Update hits with more segments. Each spans a few aligned blocks of the y-sorted rays."""
        low, high = np.searchsorted(self._y, [edges.y1, edges.y2])
        edge_ids, level = np.arange(len(low)), 0
        while (is_active := low < high).any():
            edge_ids = edge_ids[is_active]
            low = low[is_active]
            high = high[is_active]
            blocks = np.r_[low, high - 1]
            in_cover = np.r_[low, high] % 2 == 1
            if in_cover.any():
                self._search(
                    edges, np.tile(edge_ids, 2)[in_cover], blocks[in_cover], level
                )
            low = (low + 1) // 2
            high = high // 2
            level = level + 1
        self._note_crossings(
            _Edges(*(field[(edges.x1 < 0) != (edges.x2 < 0)] for field in edges))
        )

    def _search(
        self, edges: _Edges, edge_ids: np.ndarray, blocks: np.ndarray, level: int
    ) -> None:
        """Find each ray's nearest hit by binary search, since segments in a block never cross."""
        order = np.lexsort((edges.at(edge_ids, self._y[blocks << level]), blocks))
        edge_ids = edge_ids[order]
        ray_blocks = np.arange(len(self._y)) >> level
        first, high = np.searchsorted(blocks[order], [ray_blocks, ray_blocks + 1])
        low = first.copy()
        while len(rays := np.flatnonzero(low < high)):
            middle = (low[rays] + high[rays]) // 2
            is_west = edges.at(edge_ids[middle], self._y[rays]).real < self._x[rays]
            low[rays[is_west]], high[rays[~is_west]] = (
                middle[is_west] + 1,
                middle[~is_west],
            )
        rays = np.flatnonzero(low > first)
        hits = edge_ids[low[rays] - 1]
        hit_positions = edges.at(hits, self._y[rays])
        is_nearer = hit_positions > self._nearest[rays]
        self._nearest[rays[is_nearer]] = hit_positions[is_nearer]
        self._hit[rays[is_nearer]] = edges.right[hits[is_nearer]]

    def _note_crossings(self, edges: _Edges) -> None:
        y = edges.y1 - edges.x1 * (edges.y2 - edges.y1) / (edges.x2 - edges.x1)
        in_strip = (y >= 0) & (y < self._height)
        y = y[in_strip]
        trail_above = np.where(edges.x1 < 0, edges.left, edges.right)[in_strip]
        interval = np.searchsorted(self._y, y)
        np.maximum.at(self._crossing, interval, y)
        is_topmost = y == self._crossing[interval]
        self._above[interval[is_topmost]] = trail_above[is_topmost]

    def outcome(self) -> pa.RecordBatch:
        is_miss = self._nearest.real < 0
        crossings = np.flatnonzero(self._crossing >= 0)
        ends = np.unique(
            np.searchsorted(crossings, np.flatnonzero(np.r_[is_miss, True]), "right")
        )
        selected = crossings[ends[ends > 0] - 1]
        is_crossing = np.arange(len(is_miss) + len(selected)) >= len(is_miss)
        hit = np.r_[self._hit, self._above[selected]]
        return pa.record_batch(
            {
                "wall": np.full(len(hit), self._wall),
                "y": np.r_[self._y, self._crossing[selected]].astype(np.int64)
                + self._south,
                "probe": pa.array(np.r_[self._trail, selected], mask=is_crossing),
                "hit": pa.array(hit, mask=np.pad(is_miss, (0, len(selected)))),
            }
        )


def _iter_groups(
    batches: Batches, keys: Sequence[str], target_rows: int
) -> Iterator[tuple[tuple, Iterator[pa.Table]]]:
    """Group sorted rows by key, in tables of up to about ``target_rows`` rows or a few MB."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            columns = columns_to_numpy(batch, *keys)
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(*columns)), len(batch)]
            ):
                key = tuple(column[start].item() for column in columns)
                yield from ((key, part) for part in _split_by_size(batch[start:end]))

    def coalesce_batches(
        group: Iterable[tuple[tuple, pa.RecordBatch]],
    ) -> Iterator[pa.Table]:
        buffer, num_rows, num_bytes = [], 0, 0
        for _, batch in group:
            if buffer and (
                num_rows >= target_rows or num_bytes + batch.nbytes > _PIECE_BYTES
            ):
                yield pa.Table.from_batches(buffer)
                buffer, num_rows, num_bytes = [], 0, 0
            buffer.append(batch)
            num_rows = num_rows + len(batch)
            num_bytes = num_bytes + batch.nbytes
        yield pa.Table.from_batches(buffer)

    return (
        (key, coalesce_batches(group))
        for key, group in groupby(iter_keyed_slices(), lambda pair: pair[0])
    )


def _split_by_size(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Halve a batch, preserving order, until each part is one row or fits in ``_PIECE_BYTES``."""
    if len(batch) == 1 or batch.nbytes <= _PIECE_BYTES:
        return [batch]
    middle = len(batch) // 2
    return _split_by_size(batch[:middle]) + _split_by_size(batch[middle:])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
