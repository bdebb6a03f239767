"""SQL expressions that read and write layer geometries as well-known text (WKT).

Both standard WKT, ``POLYGON Z ((...))``, and extended WKT (EWKT), ``SRID=5016;POLYGON((...))``,
are parsed regardless of case and whitespace. The text is split on parentheses and commas, and
patterns are matched one vertex at a time, so there is no limit on the vertex count.
"""

from __future__ import annotations

from mapseam.functions import geometry as geo
from mapseam.functions.text import WKT_NUMBER, sql_string_list
from mapseam.functions.wkb import KINDS, SUPPORTED_KINDS, valid_geometry_or_null

_KIND_NAMES = [kind.upper() for kind in KINDS]
# Captures the SRID, geometry type and dimension tag, which must be followed by "(" or EMPTY.
_HEADER_PATTERN = (
    rf"(?i)\A\s*(?:SRID\s*=\s*(-?\d{{1,9}})\s*;\s*)?({'|'.join(_KIND_NAMES)})"
    r"\s*+(ZM|Z|M)?\s*+(?=\(|EMPTY)"
)


def is_wkt(text: str) -> str:
    """Check whether the text starts with a letter, which hex-encoded WKB never does."""
    return rf"({text} RLIKE r'\A\s*[A-Za-z]')"


def wkt_kind(text: str) -> str:
    """Return the geometry type declared in the WKT header, or null if it is unknown."""
    position = f"array_position(array({sql_string_list(_KIND_NAMES)}), upper({_head(text, 2)}))"
    return f"get(array({sql_string_list(KINDS)}), int({position}) - 1)"


def parsing_steps(text: str, default_srid: int | None = None) -> dict[str, str]:
    """Return column expressions that parse WKT. Add them in order; the last is the geometry.

    As with WKB, the result is null unless it is a valid line, polygon or multi type without
    M values. All vertices must have the same dimensions as the first. Empty members are
    dropped, a Z of NaN becomes null, and input without an SRID uses ``default_srid``.
    """
    header = f"""named_struct(
        'kind', {wkt_kind(text)},
        'srid', coalesce(try_cast({_head(text, 1)} AS int), {default_srid or "NULL"}),
        'tag', upper({_head(text, 3)}))"""
    is_multi = "(_wkt.kind LIKE 'Multi%')"
    is_polygon = "(_wkt.kind LIKE '%Polygon')"
    body = rf"trim(regexp_replace(upper(regexp_replace({text}, r'{_HEADER_PATTERN}', '')), r'\s+', ' '))"
    body = f"regexp_replace({body}, ' ?([(),]) ?', '$1')"
    member_end = rf"IF({is_polygon}, r'\)\)', r'\)')"
    empty_members = rf"r'(?<=\A\()(?:EMPTY,)++|(?<=' || {member_end} || ')(?:,EMPTY)++'"
    body = f"IF({is_multi}, regexp_replace({body}, {empty_members}, ''), {body})"
    depth = f"(1 + int({is_multi}) + int({is_polygon}))"
    is_enclosed = f"startswith(_wkt_body, repeat('(', {depth})) AND endswith(_wkt_body, repeat(')', {depth}))"
    inner = f"substring(_wkt_body, {depth} + 1, length(_wkt_body) - 2 * {depth})"
    members = rf"split(_wkt_inner, IF({is_polygon}, r'\)\),\(\(', r'\),\('), IF({is_multi}, -1, 1))"
    paths = rf"split(_member, r'\),\(', IF({is_polygon}, -1, 1))"
    path = f"transform(split(_list, ','), _item -> {_vertex('_item')})"
    parts = f"""IF(_wkt_body IN ('EMPTY', IF({is_multi}, '(EMPTY)', 'EMPTY')), array(),
        transform({members}, _member -> transform({paths}, _list -> {path})))"""
    return {
        "_wkt": header,
        "_wkt_body": f"IF(_wkt.kind IS NOT NULL AND _wkt.tag IN ('', 'Z'), {body}, NULL)",
        "_wkt_inner": f"IF({is_enclosed}, {inner}, NULL)",
        "_wkt_has_z": r"_wkt.tag = 'Z' OR _wkt_inner RLIKE r'\A[^ ,]+ [^ ,]+ '",
        "_wkt_shape": valid_geometry_or_null(
            geo.make_geometry("_wkt.kind", "_wkt.srid", parts)
        ),
    }


def to_ewkt(geometry: str) -> str:
    """Serialize a line, polygon or multi type to EWKT. Every double round-trips exactly.

    Z values are written if any vertex has one, with NaN for missing values. An empty geometry
    keeps its type, and null stays null.
    """

    def format_list(
        items: str, name: str, item_expr: str, is_enclosed: str = "true"
    ) -> str:
        joined = f"array_join(transform({items}, {name} -> {item_expr}), ',')"
        return (
            f"concat(IF({is_enclosed}, '(', ''), {joined}, IF({is_enclosed}, ')', ''))"
        )

    kind, srid, parts = (f"{geometry}.{field}" for field in ("kind", "srid", "parts"))
    z = "CASE WHEN _form.has_z THEN coalesce(string(_v.z), 'NaN') END"
    path = format_list(
        "_path", "_v", f"concat_ws(' ', string(_v.x), string(_v.y), {z})"
    )
    member = format_list("_part", "_path", path, f"{kind} LIKE '%Polygon'")
    text = f"""concat(
        coalesce('SRID=' || {srid} || ';', ''),
        IF(_form.multi, 'MULTI', ''), upper(replace({kind}, 'Multi')), IF(_form.has_z, ' Z ', ' '),
        IF(size({parts}) = 0, 'EMPTY', {format_list(parts, "_part", member, "_form.multi")}))"""
    # Single-part types cannot hold several parts, so promote such geometries to the multi type.
    output_format = f"""named_struct(
        'has_z', exists({geo.vertices(geometry)}, _v -> _v.z IS NOT NULL),
        'multi', {kind} LIKE 'Multi%' OR size({parts}) > 1)"""
    return f"""CASE WHEN {geometry} IS NULL THEN NULL
        WHEN {kind} IN ({SUPPORTED_KINDS}) THEN {geo.let("_form", output_format, text)}
        ELSE raise_error('only lines and polygons can be written as well-known text') END"""


def _head(text: str, group: int) -> str:
    return f"regexp_extract({text}, r'{_HEADER_PATTERN}', {group})"


def _vertex(item: str) -> str:
    """Parse a vertex from two or three numbers. Malformed input gives null x and y."""
    xy = rf"\A{WKT_NUMBER} {WKT_NUMBER}"
    is_well_formed = rf"IF(_wkt_has_z, {item} RLIKE r'{xy} (?:{WKT_NUMBER}|NAN)\z', {item} RLIKE r'{xy}\z')"
    ordinates = f"CAST(IF({is_well_formed}, split({item}, ' '), NULL) AS array<double>)"
    x, y, z = (f"get(_numbers, {n})" for n in range(3))
    return geo.let("_numbers", ordinates, geo.vertex(x, y, f"nanvl({z}, double(NULL))"))
