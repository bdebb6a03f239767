"""SQL expression builders for planar geometry on flat coordinate columns."""

from __future__ import annotations

from typing import NamedTuple


class Segment(NamedTuple):
    """SQL expressions for a segment's endpoints. A point has identical endpoints."""

    x1: str
    y1: str
    x2: str
    y2: str

    @classmethod
    def named(cls, prefix: str = "") -> Segment:
        """Create a segment from the columns ``x1, y1, x2, y2`` with the given prefix."""
        return cls(*(prefix + name for name in cls._fields))

    @classmethod
    def point(cls, prefix: str = "") -> Segment:
        """Create a point from the columns ``x, y`` with the given prefix."""
        return cls(f"{prefix}x", f"{prefix}y", f"{prefix}x", f"{prefix}y")

    @property
    def is_point(self) -> bool:
        return (self.x1, self.y1) == (self.x2, self.y2)

    @property
    def dx(self) -> str:
        return f"({self.x2} - {self.x1})"

    @property
    def dy(self) -> str:
        return f"({self.y2} - {self.y1})"

    @property
    def length(self) -> str:
        return norm(self.dx, self.dy)

    def low(self, axis: str) -> str:
        """Return the minimum coordinate on axis 'x' or 'y'."""
        return f"least({getattr(self, axis + '1')}, {getattr(self, axis + '2')})"

    def high(self, axis: str) -> str:
        """Return the maximum coordinate on axis 'x' or 'y'."""
        return f"greatest({getattr(self, axis + '1')}, {getattr(self, axis + '2')})"

    def columns(self, prefix: str = "") -> list[str]:
        """Return select expressions aliased as ``x1, y1, x2, y2`` with the given prefix."""
        return [f"{value} AS {prefix}{name}" for name, value in zip(self._fields, self)]


class AscendingSegment(Segment):
    """A segment whose endpoints are known to be in ascending order, so ``x1 <= x2``."""

    def low(self, axis: str) -> str:
        return self.x1 if axis == "x" else super().low(axis)

    def high(self, axis: str) -> str:
        return self.x2 if axis == "x" else super().high(axis)


def norm(dx: str, dy: str) -> str:
    """Compute a vector's length. Map coordinates don't need ``hypot``'s slow overflow guards."""
    return f"sqrt(pow({dx}, 2D) + pow({dy}, 2D))"


def boxes_intersect(a: Segment, b: Segment, tolerance: float = 0) -> str:
    """Check whether two segments' bounding boxes are within ``tolerance`` on both axes."""
    margin = f" + {tolerance}D" if tolerance else ""
    return " AND ".join(
        f"{segment.low(axis)} <= {other.high(axis)}{margin}"
        for axis in "xy"
        for segment, other in ((a, b), (b, a))
    )


def in_box(x: str, y: str, segment: Segment) -> str:
    """Check whether a point lies within a segment's bounding box, including its boundary."""
    return " AND ".join(
        f"{value} >= {segment.low(axis)} AND {value} <= {segment.high(axis)}"
        for value, axis in ((x, "x"), (y, "y"))
    )


def along(x: str, y: str, segment: Segment) -> str:
    """Compute the dot product that orders points by their projection along a segment."""
    return (
        f"(({x} - {segment.x1}) * {segment.dx} + ({y} - {segment.y1}) * {segment.dy})"
    )


def distance_to_segment(x: str, y: str, segment: Segment) -> str:
    """Compute the minimum distance from a point to a segment.

    The result is exactly 0 for a point on the segment and is bit-identical when the
    endpoints are swapped, so a segment and its reverse always tie exactly.
    """
    x1, y1, x2, y2 = segment
    start_distance = Segment(x, y, x1, y1).length
    end_distance = Segment(x, y, x2, y2).length
    if segment.is_point:
        return start_distance
    return f"""CASE
        WHEN {along(x, y, segment)} <= 0 THEN {start_distance}
        WHEN {along(x, y, Segment(x2, y2, x1, y1))} <= 0 THEN {end_distance}
        ELSE abs({_orientation(x, y, segment)}) / {segment.length} END"""


def distance_between_segments(a: Segment, b: Segment) -> str:
    """Compute the minimum distance between two segments."""
    segments_cross = " AND ".join(
        f"{_orientation(segment.x1, segment.y1, other)} * {_orientation(segment.x2, segment.y2, other)} < 0"
        for segment, other in ((a, b), (b, a))
    )
    endpoint_distances = ", ".join(
        distance_to_segment(x, y, other)
        for segment, other in ((a, b), (b, a))
        for x, y in (segment[:2], segment[2:])
    )
    return f"IF({segments_cross}, 0D, least({endpoint_distances}))"


def exact_cross_product(u: Segment, v: Segment) -> str:
    """Compute the exact cross product of two segments' directions, given integer coordinates."""
    return f"(bigint{u.dx} * bigint{v.dy} - bigint{u.dy} * bigint{v.dx})"


def rounding_tolerance(x: str, y: str) -> str:
    """Return the rounding error bound for a computed point, allowing half a ULP per axis."""
    return f"(1.2e-16 * (abs({x}) + abs({y})) + 2e-11)"


def veltkamp_high(factor: str) -> str:
    """Return the high 26 bits of a double (Veltkamp split). Products of the parts are exact."""
    scaled = f"{factor} * {2**27 + 1}D"
    return f"({scaled} - ({scaled} - {factor}))"


def product_error(a: str, a_high: str, b: str, b_high: str) -> str:
    """Compute the rounding error of ``a * b``, given both factors' high parts (Dekker, 1971)."""
    a_low = f"({a} - {a_high})"
    b_low = f"({b} - {b_high})"
    return (
        f"(({a_high} * {b_high} - {a} * {b}) + {a_high} * {b_low}"
        f" + {a_low} * {b_high} + {a_low} * {b_low})"
    )


def _orientation(x: str, y: str, segment: Segment) -> str:
    x1, y1, x2, y2 = segment
    return f"(({x1} - {x}) * ({y2} - {y}) - ({y1} - {y}) * ({x2} - {x}))"
