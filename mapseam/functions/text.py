"""SQL expressions that parse lines from well-known text (WKT), and read and write GeoJSON."""

from __future__ import annotations

from collections.abc import Iterable

from mapseam.functions import geometry as geo

_WKT_HEAD = r"(?is)\A\s*(multi)?linestring\s*(z)?\s*\((.*)\)\s*\z"
WKT_NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"

# Array nesting depth of a position in the coordinates of each GeoJSON type.
_GEOJSON_DEPTH = {
    "Point": 0,
    "MultiPoint": 1,
    "LineString": 1,
    "MultiLineString": 2,
    "Polygon": 2,
    "MultiPolygon": 3,
}


def sql_string_list(values: Iterable[str]) -> str:
    """Format values as a comma-separated list of SQL string literals."""
    return ", ".join(
        "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values
    )


def line_from_wkt(text: str, srid: str) -> str:
    """Parse a WKT LINESTRING or MULTILINESTRING, returning null if it is invalid.

    Patterns are matched one vertex at a time, so there is no limit on the vertex count.
    """
    is_multi, has_z, body = (
        f"regexp_extract({text}, r'{_WKT_HEAD}', {n})" for n in (1, 2, 3)
    )
    header = f"named_struct('multi', {is_multi} != '', 'has_z', {has_z} != '', 'body', {body})"
    inner = r"regexp_extract(_wkt.body, r'(?s)\A\s*\((.*)\)\s*\z', 1)"
    paths = rf"IF(_wkt.multi, split({inner}, r'\)\s*,\s*\('), array(_wkt.body))"
    xy = rf"\A\s*{WKT_NUMBER}\s+{WKT_NUMBER}"
    is_well_formed = rf"IF(_wkt.has_z, _item RLIKE r'{xy}\s+{WKT_NUMBER}\s*\z', _item RLIKE r'{xy}\s*\z')"
    ordinates = rf"IF({is_well_formed}, regexp_extract_all(_item, r'\S+', 0), NULL)"
    point = geo.let(
        "_numbers",
        f"CAST({ordinates} AS array<double>)",
        _vertex_from_array("_numbers"),
    )
    parts = f"transform({paths}, _list -> array(transform(split(_list, ','), _item -> {point})))"
    line = geo.make_geometry(
        "IF(_wkt.multi, 'MultiLineString', 'LineString')", srid, parts
    )
    return valid_line_or_null(geo.let("_wkt", header, line))


def line_from_geojson(text: str, srid: str) -> str:
    """Parse a GeoJSON LineString or MultiLineString, returning null if it is invalid."""
    # Spark's JSON reader stops at the end of the first value. To detect trailing content,
    # wrap the text in an array, followed by a sentinel that the text cannot contain.
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    schema = "array<struct<type:string,coordinates:string>>"
    with_sentinel = f"""concat('[', {text}, ', {{"type": "', md5({text}), '"}}]')"""
    parsed = f"from_json({with_sentinel}, '{schema}', {strict_options})"
    kind = "_json[0].type"
    coordinates = "_json[0].coordinates"
    is_well_formed = (
        f"get(_json, 1).type <=> md5({text})"
        f" AND {kind} IN ('LineString', 'MultiLineString')"
        rf" AND {coordinates} RLIKE r'\A[-+.,\deE\s\[\]]*\z'"
        rf" AND {coordinates} NOT RLIKE r'\[(?:[^\[\],]*,){{3}}'"
        rf""" AND {text} RLIKE r'"coordinates"\s*:\s*\['"""
    )
    line = f"IF({is_well_formed}, {from_geojson(kind, coordinates, srid)}, NULL)"
    return valid_line_or_null(geo.let("_json", parsed, line))


def from_geojson(kind: str, coordinates: str, srid: int | str) -> str:
    """Build a geometry from a GeoJSON type and the JSON text of its coordinates."""
    depth_cases = " ".join(
        f"WHEN '{name}' THEN {3 - n}" for name, n in _GEOJSON_DEPTH.items()
    )
    pad_depth = f"CASE {kind} {depth_cases} END"
    padded = (
        f"concat(repeat('[', {pad_depth}), {coordinates}, repeat(']', {pad_depth}))"
    )
    parsed = f"from_json({padded}, 'array<array<array<array<double>>>>')"
    nested = _map_vertices(parsed, _vertex_from_array("_point"))
    parts = rf"""CASE
        WHEN {coordinates} RLIKE r'\A\[\s*\]\z' THEN array()
        WHEN {kind} = 'MultiLineString' THEN transform(_nested[0], _one -> array(_one))
        WHEN {kind} = 'MultiPoint' THEN transform(_nested[0][0], _one -> array(array(_one)))
        ELSE _nested END"""
    return f"IF({kind} IS NULL, NULL, {geo.make_geometry(kind, srid, geo.let('_nested', nested, parts))})"


def to_geojson(geometry: str) -> str:
    """Serialize a geometry to GeoJSON. Null becomes JSON null, and 2D positions omit Z."""
    position = (
        "slice(array(_point.x, _point.y, _point.z), 1, IF(_point.z IS NULL, 2, 3))"
    )
    kind = f"{geometry}.kind"
    # Single-part types cannot hold several parts, so promote such geometries to the multi type.
    is_multi = f"({kind} LIKE 'Multi%' OR size({geometry}.parts) > 1)"
    coordinates = f"""CASE
        WHEN size(_nested) = 0 THEN '[]'
        WHEN {kind} LIKE '%Polygon' THEN IF({is_multi}, to_json(_nested), to_json(_nested[0]))
        WHEN {kind} LIKE '%LineString'
            THEN IF({is_multi}, to_json(flatten(_nested)), to_json(_nested[0][0]))
        ELSE IF({is_multi}, to_json(flatten(flatten(_nested))), to_json(_nested[0][0][0])) END"""
    body = geo.let("_nested", _map_vertices(f"{geometry}.parts", position), coordinates)
    type_name = f"concat(IF({is_multi}, 'Multi', ''), replace({kind}, 'Multi'))"
    text = f"""concat('{{"type":"', {type_name}, '","coordinates":', {body}, '}}')"""
    return f"IF({geometry} IS NULL, 'null', {text})"


def _vertex_from_array(ordinates: str) -> str:
    return geo.vertex(*(f"get({ordinates}, {index})" for index in range(3)))


def _map_vertices(parts: str, body: str) -> str:
    path_lambda = f"_ring -> transform(_ring, _point -> {body})"
    return f"transform({parts}, _part -> transform(_part, {path_lambda}))"


def valid_line_or_null(line: str) -> str:
    """Return the line if each path has two or more finite vertices, all 2D or all 3D; else null."""
    is_finite = geo.is_finite("_v")
    same_dimension = f"(_v.z IS NULL) = ({geo.height('_shape')} IS NULL)"
    is_valid = (
        "array_size(_shape.parts) > 0"
        " AND forall(flatten(_shape.parts), _p -> array_size(_p) >= 2)"
        f" AND forall({geo.vertices('_shape')}, _v -> {is_finite} AND {same_dimension})"
    )
    return geo.let("_shape", line, f"IF({is_valid}, _shape, NULL)")
