"""SQL expression builders for the nested geometry column and for individual paths."""

from __future__ import annotations

from mapseam.functions.planar import norm
from mapseam.model import GEOMETRY_TYPE, MM_PER_METRE


def vertex(x: str, y: str, z: str = "CAST(NULL AS double)") -> str:
    """Build a vertex struct, which is 2D unless ``z`` is given."""
    return f"named_struct('x', {x}, 'y', {y}, 'z', {z})"


def make_geometry(kind: str, srid: int | str, parts: str) -> str:
    """Build a geometry struct from ``kind``, ``srid`` and ``parts`` expressions."""
    struct_expr = f"named_struct('kind', {kind}, 'srid', {srid}, 'parts', {parts})"
    return f"CAST({struct_expr} AS {GEOMETRY_TYPE})"


def with_parts(geometry: str, parts: str, kind: str | None = None) -> str:
    """Replace a geometry's parts, and optionally its kind. A null geometry stays null."""
    rebuilt = make_geometry(kind or f"{geometry}.kind", f"{geometry}.srid", parts)
    return f"IF({geometry} IS NULL, NULL, {rebuilt})"


def vertices(geometry: str) -> str:
    """Flatten all stored vertices into a single array."""
    return f"flatten(flatten({geometry}.parts))"


def vertex_count(geometry: str) -> str:
    """Return the number of stored vertices, or 0 for a null or empty geometry."""
    return f"coalesce(array_size({vertices(geometry)}), 0)"


def first_vertex(geometry: str) -> str:
    """Return the first vertex of the first path, or null if there is none."""
    return f"get(get(get({geometry}.parts, 0), 0), 0)"


def last_vertex(geometry: str) -> str:
    """Return the last vertex of the last path, or null if there is none."""
    return (
        f"try_element_at(try_element_at(try_element_at({geometry}.parts, -1), -1), -1)"
    )


def has_vertices(geometry: str) -> str:
    """Check that a geometry is neither null nor empty. The result is never null."""
    return f"({first_vertex(geometry)} IS NOT NULL)"


def height(geometry: str) -> str:
    """Return the first vertex's z, which defines a contour's elevation, or null if it is 2D."""
    return f"{first_vertex(geometry)}.z"


def bounds(geometry: str) -> list[str]:
    """Return bounding box columns ``xmin``, ``ymin``, ``xmax``, ``ymax``; null if no vertices."""
    points = vertices(geometry)
    return [
        f"array_{bound}({points}.{axis}) AS {axis}{bound}"
        for bound in ("min", "max")
        for axis in "xy"
    ]


def vertex_pairs(path: str) -> str:
    """Return pairs of consecutive vertices as structs with fields ``0`` and ``1``."""
    num_segments = f"greatest(size({path}) - 1, 0)"
    return f"arrays_zip(slice({path}, 1, {num_segments}), slice({path}, 2, {num_segments}))"


def segment_lengths(path: str) -> str:
    """Compute the XY length of each segment of a path."""
    segment_length = norm(f"_to.x - {path}[_step].x", f"_to.y - {path}[_step].y")
    return (
        f"transform(slice({path}, 2, size({path})), (_to, _step) -> {segment_length})"
    )


def path_length(path: str) -> str:
    """Compute the XY length of a path."""
    return f"aggregate({segment_lengths(path)}, 0D, (_run, _length) -> _run + _length)"


def length(geometry: str) -> str:
    """Compute the total XY length of all paths, or 0 for a null or empty geometry."""
    add_path_length = f"(_total, _line) -> _total + {path_length('_line')}"
    return f"coalesce(aggregate(flatten({geometry}.parts), 0D, {add_path_length}), 0D)"


def signed_area(ring: str) -> str:
    """Compute the shoelace area relative to the first vertex, implicitly closing the ring."""
    x, y = (f"double(_to.{axis} - {ring}[0].{axis})" for axis in "xy")
    from_x, from_y = (
        f"double({ring}[_step].{axis} - {ring}[0].{axis})" for axis in "xy"
    )
    cross_product = f"(_to, _step) -> {from_x} * {y} - {from_y} * {x}"
    cross_products = f"transform(slice({ring}, 2, size({ring})), {cross_product})"
    return f"aggregate({cross_products}, 0D, (_area, _wedge) -> _area + _wedge) / 2"


def digest(geometry: str) -> str:
    """Compute a SHA-256 digest of a geometry's XY coordinates, ignoring each path's direction."""
    xy_path = "transform(_path, _v -> struct(_v.x + 0D, _v.y + 0D))"
    canonical = let("_xy", xy_path, "least(_xy, reverse(_xy))")
    parts = f"transform({geometry}.parts, _paths -> transform(_paths, _path -> {canonical}))"
    return f"unhex(sha2(string({parts}), 256))"


def size_columns(geometry: str) -> list[str]:
    """Return select expressions for the ``vertex_count`` and ``length`` columns."""
    return [
        f"{vertex_count(geometry)} AS vertex_count",
        f"{length(geometry)} AS length",
    ]


def is_closed(path: str) -> str:
    """Check whether a path's endpoints have the same x and y."""
    return f"({path}[0].x = element_at({path}, -1).x AND {path}[0].y = element_at({path}, -1).y)"


def is_finite(vertex: str) -> str:
    """Check whether a vertex's x, y and optional z are finite; null if x or y is missing."""
    coordinates = f"{vertex}.x", f"{vertex}.y", f"coalesce({vertex}.z, 0D)"
    return " AND ".join(
        f"abs({coordinate}) < double('Infinity')" for coordinate in coordinates
    )


def drop_consecutive_duplicates(path: str) -> str:
    """Deduplicate consecutive vertices with the same XY, keeping the first of each run."""
    differs_from_previous = (
        f"_here.x != {path}[_at - 1].x OR _here.y != {path}[_at - 1].y"
    )
    return f"filter({path}, (_here, _at) -> IF(_at = 0, true, {differs_from_previous}))"


def to_grid_steps(coordinate: str, steps_per_metre: float) -> str:
    """Convert a coordinate to whole grid steps, as a double, rounding half to even.

    The double nearest to a half step is treated as a tie, regardless of its magnitude.
    """
    half_steps = f"rint({coordinate} * {2 * steps_per_metre}D)"
    is_exact = f"{half_steps} / {2 * steps_per_metre}D = {coordinate}"
    return (
        f"rint(IF({is_exact}, {half_steps} * 0.5D, {coordinate} * {steps_per_metre}D))"
    )


def to_millimetres(coordinate: str) -> str:
    """Convert a coordinate to whole millimetres, as a double."""
    return to_grid_steps(coordinate, MM_PER_METRE)


def is_degenerate_on_grid(path: str) -> str:
    """Check whether all vertices of a path round to the same point on the millimetre grid."""
    conditions = (
        f"{to_millimetres(f'array_min({path}.{axis})')} = {to_millimetres(f'array_max({path}.{axis})')}"
        for axis in "xy"
    )
    return f"({' AND '.join(conditions)})"


def is_closed_on_grid(path: str) -> str:
    """Check whether a path's endpoints round to the same point on the millimetre grid."""
    conditions = (
        f"{to_millimetres(f'{path}[0].{axis}')} = {to_millimetres(f'element_at({path}, -1).{axis}')}"
        for axis in "xy"
    )
    return f"({' AND '.join(conditions)})"


def snap_path_to_grid(path: str, steps_per_metre: float, unit: float = 1) -> str:
    """Snap a path to a grid, in units of ``unit`` grid steps, and drop consecutive duplicates.

    Adding zero normalizes negative zero to positive zero.
    """
    x, y = (
        f"{to_grid_steps(f'_raw.{axis}', steps_per_metre)} / {unit}D + 0D"
        for axis in "xy"
    )
    snapped = f"transform({path}, _raw -> {vertex(x, y, '_raw.z')})"
    return let("_rounded", snapped, drop_consecutive_duplicates("_rounded"))


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
