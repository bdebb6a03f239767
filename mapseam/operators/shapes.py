"""Explode layers into paths, segments and vertices, and apply row-level geometry transforms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mapseam.frames import star_except, aggregate_by
from mapseam.functions import geometry as geo
from mapseam.functions.planar import Segment
from mapseam.model import MM_PER_METRE, SRID


def explode_parts(layer: DataFrame, geometry: str = "geometria") -> DataFrame:
    """Return one row per ``part``, each with a single-part geometry."""
    single_part = geo.make_geometry("replace(_kind, 'Multi')", "_srid", "array(_paths)")
    return layer.selectExpr(
        star_except(geometry),
        f"{geometry}.kind AS _kind",
        f"{geometry}.srid AS _srid",
        f"posexplode({geometry}.parts) AS (part, _paths)",
    ).selectExpr(
        star_except("_kind", "_srid", "_paths"), f"{single_part} AS {geometry}"
    )


def explode_paths(layer: DataFrame, geometry: str = "geometria") -> DataFrame:
    """Return one row per line path or polygon ring: ``part, ring, path``."""
    return layer.selectExpr(
        star_except(geometry), f"posexplode({geometry}.parts) AS (part, _paths)"
    ).selectExpr(star_except("_paths"), "posexplode(_paths) AS (ring, path)")


def path_vertices(paths: DataFrame) -> DataFrame:
    """Return one row per vertex of each ``path``: ``pos, x, y, z``."""
    return paths.selectExpr(
        star_except("path"), "posexplode(path) AS (pos, _vertex)"
    ).selectExpr(star_except("_vertex"), "_vertex.*")


def explode_vertices(layer: DataFrame, geometry: str = "geometria") -> DataFrame:
    """Return one row per stored vertex: ``part, ring, pos, x, y, z``."""
    return path_vertices(explode_paths(layer, geometry))


def path_segments(paths: DataFrame) -> DataFrame:
    """Return one row per segment of each ``path``: ``pos, x1, y1, z1, x2, y2, z2``."""
    pairs = geo.vertex_pairs("path")
    # x and y are never null. Marking them non-nullable avoids null checks in later expressions.
    non_nullable = "coalesce({}, double('NaN'))"
    endpoint_cols = [
        f"{template.format(f'_ends.`{end}`.{axis}')} AS {axis}{end + 1}"
        for end in (0, 1)
        for axis, template in zip("xyz", (non_nullable, non_nullable, "{}"))
    ]
    return paths.selectExpr(
        star_except("path"), f"posexplode({pairs}) AS (pos, _ends)"
    ).selectExpr(star_except("_ends"), *endpoint_cols)


def explode_segments(layer: DataFrame, geometry: str = "geometria") -> DataFrame:
    """Return ``part, ring, pos`` and both endpoints of each segment, including zero-length ones."""
    return path_segments(explode_paths(layer, geometry))


def plain_segments(
    layer: DataFrame, *keep_cols: str, geometry: str = "geometria"
) -> DataFrame:
    """Return ``keep_cols`` and ``x1, y1, x2, y2`` for every segment."""
    segments = explode_segments(layer.select(*keep_cols, geometry), geometry)
    return segments.drop("part", "ring", "pos", "z1", "z2")


def ascending(segments: DataFrame) -> DataFrame:
    """Orient each segment so that its smaller endpoint, ordered by x and then y, comes first."""
    coords = Segment.named()
    oriented = Segment(
        *(f"IF(_turn, {b}, {a})" for a, b in zip(coords, (*coords[2:], *coords[:2])))
    )
    return segments.selectExpr(
        "*", "IF(x1 = x2, y1 > y2, x1 > x2) AS _turn"
    ).selectExpr(*oriented.columns(), star_except("_turn", *coords))


def path_ends(paths: DataFrame) -> DataFrame:
    """Return one row per ``path`` endpoint: ``which_end`` ('first' or 'last') and ``x, y, z``."""
    endpoints = "map('first', path[0], 'last', element_at(path, -1))"
    return paths.selectExpr(
        star_except("path"), f"explode({endpoints}) AS (which_end, _end)"
    ).selectExpr(star_except("_end"), "_end.*")


def path_midpoints(paths: DataFrame) -> DataFrame:
    """Return the midpoint ``x, y`` of each ``path``, measured by XY length."""
    midpoint_position = """aggregate(
        _lengths,
        struct(0 AS pos, aggregate(_lengths, 0D, (a, b) -> a + b) / 2 AS ahead, false AS done),
        (at, step) -> IF(
            at.done OR at.ahead <= step,
            struct(at.pos AS pos, at.ahead AS ahead, true AS done),
            struct(at.pos + 1 AS pos, at.ahead - step AS ahead, false AS done)))"""
    fraction = "coalesce(try_divide(_half.ahead, _lengths[_half.pos]), 0D)"
    start = "path[_half.pos]"
    end = "path[_half.pos + 1]"
    return (
        paths.selectExpr("*", f"{geo.segment_lengths('path')} AS _lengths")
        .selectExpr("*", f"{midpoint_position} AS _half")
        .selectExpr(
            star_except("path", "_lengths", "_half"),
            *(
                f"{start}.{axis} + {fraction} * ({end}.{axis} - {start}.{axis}) AS {axis}"
                for axis in "xy"
            ),
        )
    )


def drop_repeated_vertices(paths: DataFrame) -> DataFrame:
    """Deduplicate consecutive vertices with equal x and y in each ``path``, keeping the first."""
    return paths.withColumn("path", expr(geo.drop_consecutive_duplicates("path")))


def in_millimetres(
    df: DataFrame, *coordinate_cols: str, cast: str = "double"
) -> DataFrame:
    """Convert coordinate columns from metres to whole millimetres."""
    return df.withColumns(
        {
            name: expr(f"CAST({geo.to_millimetres(name)} AS {cast})")
            for name in coordinate_cols
        }
    )


def boundaries(polygons: DataFrame, geometry: str = "geometria") -> DataFrame:
    """Convert each polygon to a MultiLineString of its shells and holes."""
    lines = f"transform(flatten({geometry}.parts), _path -> array(_path))"
    boundary = geo.with_parts(geometry, lines, kind="'MultiLineString'")
    return polygons.withColumn(geometry, expr(boundary))


def drop_z(layer: DataFrame, geometry: str = "geometria") -> DataFrame:
    """Convert geometries to 2D by dropping their z values."""
    path = f"transform(_path, _v -> {geo.vertex('_v.x', '_v.y')})"
    parts = f"transform({geometry}.parts, _paths -> transform(_paths, _path -> {path}))"
    return layer.withColumn(geometry, expr(geo.with_parts(geometry, parts)))


def quantize(
    layer: DataFrame, grid_size: float = 1 / MM_PER_METRE, geometry: str = "geometria"
) -> DataFrame:
    """Snap x and y to a grid, preserving z, and drop repeated vertices and collapsed paths.

    A polygon part is dropped if its shell collapses. A geometry with no parts left becomes empty.
    """
    path = geo.snap_path_to_grid("_path", 1 / grid_size, unit=1 / grid_size)
    snapped_parts = (
        f"transform({geometry}.parts, _paths -> transform(_paths, _path -> {path}))"
    )
    min_vertices = f"""CASE WHEN {geometry}.kind LIKE '%Polygon' THEN 4
        WHEN {geometry}.kind LIKE '%Point' THEN 1 ELSE 2 END"""
    parts = f"""transform(
        filter({snapped_parts}, _paths -> size(get(_paths, 0)) >= {min_vertices}),
        _paths -> filter(_paths, _path -> size(_path) >= {min_vertices}))"""
    return layer.withColumn(geometry, expr(geo.with_parts(geometry, parts)))


def drop_degenerate(lines: DataFrame, geometry: str = "geometria") -> DataFrame:
    """Keep rows whose geometry has a positive XY length."""
    return lines.filter(f"{geo.length(geometry)} > 0")


def require_geometry(
    layer: DataFrame, kind: str, srid: int = SRID, geometry: str = "geometria"
) -> DataFrame:
    """Add a lazy check that fails the job if a non-null geometry is not a 2D ``kind`` in ``srid``."""
    is_valid = (
        f"{geometry} IS NULL OR ({geometry}.kind = '{kind}' AND {geometry}.srid = {srid}"
        f" AND {geo.height(geometry)} IS NULL)"
    )
    error_expr = f"raise_error('{geometry} must be a 2D {kind} in srid {srid}')"
    return layer.withColumn(geometry, expr(f"IF({is_valid}, {geometry}, {error_expr})"))


def bounding_boxes(layer: DataFrame, geometry: str = "geometria") -> DataFrame:
    """Replace each geometry with ``xmin, ymin, xmax, ymax``, dropping rows without vertices."""
    non_empty = layer.filter(geo.has_vertices(geometry))
    return non_empty.selectExpr(star_except(geometry), *geo.bounds(geometry))


def point_layer(
    points: DataFrame, height_col: str = "z", srid: int = SRID
) -> DataFrame:
    """Replace ``x``, ``y`` and a height column with a 3D point ``geometria``."""
    point = geo.make_geometry(
        "'Point'", srid, f"array(array(array({geo.vertex('x', 'y', height_col)})))"
    )
    return points.selectExpr(star_except("x", "y", height_col), f"{point} AS geometria")


def collect_points(
    points: DataFrame,
    keys: Sequence[str],
    *aggregates: str,
    order_by: Sequence[str] = (),
    srid: int = SRID,
) -> DataFrame:
    """Collect one MultiPoint ``geometria`` per key, ordered by ``order_by`` and then x and y."""
    sorted_points = (
        f"sort_array(collect_list(struct({', '.join([*order_by, 'x', 'y', 'z'])})))"
    )
    parts = f"transform({sorted_points}, p -> array(array({geo.vertex('p.x', 'p.y', 'p.z')})))"
    multipoint = geo.make_geometry("'MultiPoint'", srid, parts)
    return aggregate_by(points, keys, *aggregates, f"{multipoint} AS geometria")
