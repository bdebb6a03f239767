"""Tests that worker memory stays bounded regardless of chain length."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from mapseam.functions import kernels, sweeps

LOOPS, CORNERS, PER_BATCH = 2000, 1000, 50
LIMIT = 10 << 20


def loops(first, closed=True):
    """Return the minimum ``x`` and points of each open or closed chain in a side-by-side batch."""
    x = 2 * CORNERS * np.arange(first, first + PER_BATCH)
    dx = np.r_[: CORNERS - 2, 9, 0]
    dy = np.r_[np.zeros(CORNERS - 2, int), 9, 9 * (not closed)]
    points = pa.StructArray.from_arrays(
        [(x[:, None] + dx).ravel(), np.tile(dy, len(x))], "xy"
    )
    return x, pa.ListArray.from_arrays(CORNERS * np.arange(len(x) + 1), points)


def generate_half_edges(closed=True, copies=1):
    for first in range(0, LOOPS // copies, PER_BATCH):
        x, points = loops(first, closed)
        row = np.arange(2 * copies * len(x))
        chain = row // (2 * copies)
        backward = row // copies % 2 == 1
        zeros = 0 * row
        node = {"x": x[chain], "y": 9 * backward * (not closed), "angle": backward / 2}
        yield pa.record_batch(
            node
            | {"x1": x[chain], "y1": zeros, "angle1": zeros / 1, "backward": backward}
            | {"serial": 2 * copies * first + row}
            | {"points": points.take(pa.array(chain, mask=backward))}
        )


def run(kernel, batches, *args):
    """Run a kernel and return its output and the most input bytes consumed between yields."""
    buffered_bytes, results = [0], []

    def track_input_bytes():
        for batch in batches:
            buffered_bytes[-1] += batch.nbytes
            yield batch

    for result in kernel(track_input_bytes(), *args):
        results.append(result)
        buffered_bytes.append(0)
    return pa.Table.from_batches(results), max(buffered_bytes)


def test_labels_trails_of_long_chains_in_bounded_memory():
    trails, peak_bytes = run(kernels.label_trails, generate_half_edges())
    assert peak_bytes < LIMIT
    assert not any(trails["loose"].to_pylist())
    assert (
        len({*trails["on_left"].to_pylist(), *trails["on_right"].to_pylist()})
        == 2 * LOOPS
    )


def test_closes_rings_of_long_chains_in_bounded_memory():
    def make_batch(first):
        x, points = loops(first)
        ends = {"x": x, "y": 0 * x, "angle": 0.0 * x, "to_x": x, "to_y": 0 * x}
        return pa.record_batch(
            ends | {"to_angle": 0 * x + 0.5, "face_id": x, "points": points}
        )

    faces, peak_bytes = run(
        kernels.close_rings, map(make_batch, range(0, LOOPS, PER_BATCH)), 1
    )
    assert peak_bytes < LIMIT
    assert faces["area"].to_pylist() == [(CORNERS - 3) * 9 / 2] * LOOPS


def test_duplicate_chains_share_a_chunk_in_bounded_memory():
    trails, peak_bytes = run(kernels.label_trails, generate_half_edges(copies=2))
    assert peak_bytes < LIMIT
    backward, is_copy = kernels.columns_to_numpy(trails, "backward", "is_copy")
    assert list(is_copy[~backward]) == [False, True] * (LOOPS // 2)


def test_long_dangles_get_same_trail_on_both_sides_in_bounded_memory():
    trails, peak_bytes = run(kernels.label_trails, generate_half_edges(closed=False))
    assert peak_bytes < LIMIT
    left, right, loose = kernels.columns_to_numpy(
        trails, "on_left", "on_right", "loose"
    )
    assert all(left == right) and loose.sum() < LOOPS / 100


def make_strip_rows(wall, x, **columns):
    """Build a record batch for the strip starting at ``wall``. Omitted columns are null."""
    position = {"wall": 0 * x + wall, "south": 0 * x - 1, "north": 0 * x + 10, "x": x}
    nulls = dict.fromkeys(
        ("y", "trail", "on_left", "on_right"), pa.nulls(len(x), pa.int64())
    )
    null_points = {"points": pa.nulls(len(x), loops(0)[1].type)}
    return pa.record_batch(position | nulls | null_points | columns)


@pytest.mark.parametrize("in_one_batch", [False, True])
def test_casts_rays_against_long_chains_in_bounded_memory(in_one_batch):
    min_x = 2 * CORNERS * np.arange(LOOPS)
    batches = [make_strip_rows(-1, min_x + CORNERS, y=0 * min_x + 4, trail=~min_x)]
    for x, points in map(loops, range(0, LOOPS, PER_BATCH)):
        batches.append(make_strip_rows(-1, x, on_left=x + 1, on_right=x, points=points))
    batches = [pa.concat_batches(batches)] if in_one_batch else batches
    tracemalloc.start()
    try:
        hits = pa.Table.from_batches(sweeps.cast_rays(iter(batches)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sorted(zip(*kernels.columns_to_numpy(hits, "hit", "probe"))) == list(
        zip(min_x, ~min_x)
    )
    assert peak_bytes < 2 * LIMIT


def test_ray_hits_are_flushed_in_bounded_batches():
    x = np.arange(100)
    strips = (
        make_strip_rows(wall, wall + x, y=0 * x, trail=wall + x)
        for wall in range(0, 5000, 100)
    )
    hit_batches = list(sweeps.cast_rays(strips, chunk_rows=200))
    assert pa.Table.from_batches(hit_batches)["probe"].sort().to_pylist() == list(
        range(5000)
    )
    assert max(map(len, hit_batches)) == 200
