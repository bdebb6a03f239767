"""SQL expressions that read and write well-known binary (WKB), as used by spatial databases.

Both standard WKB and extended WKB (EWKB), which includes the SRID, are read in either byte
order. A first pass uses the element counts to find the offset of each part and path. Coordinates
are decoded only if the counts account for every byte. Doubles are converted to and from their
bit patterns with exact arithmetic.

GeoPackage stores standard WKB after a header with the SRID and an optional bounding box.
"""

from __future__ import annotations

from collections.abc import Callable

from mapseam.functions import geometry as geo
from mapseam.functions.text import sql_string_list
from mapseam.model import LINE_KINDS, POLYGON_KINDS

# Geometry types ordered by WKB type code, starting at 1.
KINDS = (
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
    "GeometryCollection",
)
SUPPORTED_KINDS = sql_string_list([*LINE_KINDS, *POLYGON_KINDS])
# EWKB sets these flag bits in the type code. Standard WKB adds 1000 for Z coordinates.
Z_FLAG = 0x80000000
SRID_FLAG = 0x20000000
_PLAIN_Z = 1000
# A GeoPackage header starts with the magic bytes "GP" and version 0. Its flags encode the byte
# order, which of these sizes the bounding box has, and whether the geometry is empty.
_PACKAGE_MARK = "475000"
_BOX_BYTES = (0, 32, 48, 48, 64)
_XY_BOX_FLAG = 2
_EMPTY_FLAG = 16
_FRACTION_BITS = 52
_EXPONENT_BIAS = 1023
_NAN_BITS = 0x7FF8000000000000
_LOW_NIBBLES = 0x0F0F0F0F0F0F0F0F
# Offsets are accumulated in blocks, because appending to an array copies it.
_BLOCK = 256


def decoding_steps(data: str, default_srid: int | None = None) -> dict[str, str]:
    """Return column expressions that decode WKB. Add them in order; the last is the geometry.

    The result is null unless it is a valid line, polygon or multi type: paths have enough finite
    vertices, and rings are closed. Empty members are dropped, and a Z of NaN becomes null.
    Input without an SRID uses ``default_srid``.
    """
    is_multi = "_wkb_outer.kind LIKE 'Multi%'"
    member_offsets = _item_offsets(
        f"IF({is_multi}, _wkb_outer.body + 4L, 1L)",
        f"IF({is_multi}, {_read_item_count('_wkb_outer')}, 1L)",
        lambda at: geo.let("_head", _parse_header(at), _member_end()),
    )
    is_fully_consumed = "element_at(_wkb_members, -1) = length(_wkb) + 1L"
    headers = f"IF({is_fully_consumed}, transform({_start_offsets('_wkb_members')}, _at -> {_parse_header('_at')}), NULL)"
    path_offsets = _item_offsets(*_paths_of_member(), _path_end)
    part = f"transform({_start_offsets('_paths')}, _at -> {_path('_at')})"
    geometry = geo.make_geometry(
        "_outer.kind",
        f"coalesce(_outer.srid, _wkb_stored.srid, {default_srid or 'NULL'})",
        "filter(_wkb_parts, _part -> exists(_part, _path -> size(_path) > 0))",
    )
    steps = {
        "_wkb_outer": _parse_header("1L"),
        "_wkb_members": member_offsets,
        "_wkb_heads": headers,
        "_wkb_paths": f"transform(_wkb_heads, _head -> {path_offsets})",
        "_wkb_parts": f"zip_with(_wkb_heads, _wkb_paths, (_head, _paths) -> {part})",
    }
    # Spark copies a binary column on every reference, but does not copy a lambda variable.
    bound_steps = {
        name: geo.let("_wkb", "_wkb_stored.bytes", expr) for name, expr in steps.items()
    }
    validated = valid_geometry_or_null(geo.let("_outer", "_wkb_outer", geometry))
    return {
        "_wkb_stored": _strip_geopackage_header(data),
        **bound_steps,
        "_wkb_shape": validated,
    }


def wkb_kind(data: str) -> str:
    """Return the geometry type declared in the WKB header, or null if it is unknown."""
    return geo.let(
        "_wkb", f"{_strip_geopackage_header(data)}.bytes", f"{_parse_header('1L')}.kind"
    )


def has_geopackage_header(data: str) -> str:
    """Check whether the bytes start with a GeoPackage header."""
    return f"(substring({data}, 1, 3) = X'{_PACKAGE_MARK}')"


def from_hex(text: str) -> str:
    """Decode a hex string with an optional ``\\x`` prefix, returning null if it is invalid."""
    digits = rf"IF(startswith({text}, r'\x'), substring({text}, 3), {text})"
    return f"IF(octet_length({text}) % 2 = 0, try_to_binary({digits}, 'hex'), NULL)"


def to_ewkb_hex(geometry: str, big_endian: str = "false") -> str:
    """Encode a line, polygon or multi type as upper-case hex EWKB.

    Only the outermost geometry includes the SRID. Z values are written if any vertex has one,
    with NaN for missing values. An empty geometry keeps its type, and null stays null.
    """
    return _to_hex(geometry, big_endian, packaged=False)


def to_package_hex(geometry: str, big_endian: str = "false") -> str:
    """Like ``to_ewkb_hex``, but in GeoPackage format. Non-empty geometries get a bounding box."""
    return _to_hex(geometry, big_endian, packaged=True)


def _to_hex(geometry: str, big_endian: str, packaged: bool) -> str:
    def encode_ints(*values: str) -> str:
        return _ints_to_hex(
            f"array({', '.join(f'bigint({value})' for value in values)})", 4
        )

    def encode_header(kind: str, flags: str = "0") -> str:
        z_code = f"IF(_form.has_z, {_PLAIN_Z if packaged else Z_FLAG}, 0)"
        code = f"array_position(array({sql_string_list(KINDS)}), {kind}) + {z_code}"
        return f"IF(_form.big, '00', '01') || {encode_ints(f'{code} + {flags}')}"

    def concat_items(items: str, name: str, item_expr: str) -> str:
        return f"array_join(transform({items}, {name} -> {item_expr}), '')"

    kind, srid, parts = (f"{geometry}.{field}" for field in ("kind", "srid", "parts"))
    ordinates = "slice(array(_v.x, _v.y, _v.z), 1, 2 + int(_form.has_z))"
    bits = f"transform(flatten(transform(_path, _v -> {ordinates})), _n -> {_double_to_bits('_n')})"
    path = f"{encode_ints('size(_path)')} || {_ints_to_hex(bits, 8)}"
    ring_count = f"IF(_form.member = 'Polygon', {encode_ints('size(_part)')}, '')"
    member_header = f"IF(_form.multi, {encode_header('_form.member')}, '')"
    member = (
        f"{member_header} || {ring_count} || {concat_items('_part', '_path', path)}"
    )
    outer_kind = "IF(_form.multi, 'Multi', '') || _form.member"
    if packaged:
        points = geo.vertices(geometry)
        bounds = (
            f"array_{agg}({points}.{axis})" for axis in "xy" for agg in ("min", "max")
        )
        bbox = _ints_to_hex(
            f"transform(array({', '.join(bounds)}), _n -> {_double_to_bits('_n')})", 8
        )
        flags = (
            f"int(NOT _form.big) + IF(size({parts}) = 0, {_EMPTY_FLAG}, {_XY_BOX_FLAG})"
        )
        prefix = f"""'{_PACKAGE_MARK}', lpad(hex({flags}), 2, '0'),
            {encode_ints(f"coalesce({srid}, -1) & {2**32 - 1}")},
            IF(size({parts}) = 0, '', {bbox}), {encode_header(outer_kind)}"""
    else:
        prefix = f"""{encode_header(outer_kind, f"IF({srid} IS NULL, 0, {SRID_FLAG})")},
            {encode_ints(f"{srid} & {2**32 - 1}")}"""
    text = f"""concat(
        {prefix},
        IF(_form.multi OR size({parts}) = 0, {encode_ints(f"size({parts})")}, ''),
        {concat_items(parts, "_part", member)})"""
    # Single-part types cannot hold several parts, so promote such geometries to the multi type.
    output_format = f"""named_struct(
        'big', {big_endian},
        'has_z', exists({geo.vertices(geometry)}, _v -> _v.z IS NOT NULL),
        'multi', {kind} LIKE 'Multi%' OR size({parts}) > 1,
        'member', replace({kind}, 'Multi'))"""
    return f"""CASE WHEN {geometry} IS NULL THEN NULL
        WHEN {kind} IN ({SUPPORTED_KINDS}) THEN {geo.let("_form", output_format, text)}
        ELSE raise_error('only lines and polygons can be written as well-known binary') END"""


def _strip_geopackage_header(data: str) -> str:
    """Return the ``bytes`` after any GeoPackage header, and its ``srid`` (null if undefined)."""
    flags = f"int(conv(hex({_bytes('4L', 1)}), 16, 10))"
    bbox_bytes = f"get(array{_BOX_BYTES}, shiftright({flags} & {~_EMPTY_FLAG}, 1))"
    srid = f"nullif(try_cast({_read_uint32('5L', f'{flags} % 2 = 1')} AS int), 0)"
    stripped = (
        f"named_struct('bytes', substring(_wkb, 9 + {bbox_bytes}), 'srid', {srid})"
    )
    unchanged = "named_struct('bytes', _wkb, 'srid', int(NULL))"
    return geo.let(
        "_wkb", data, f"IF({has_geopackage_header('_wkb')}, {stripped}, {unchanged})"
    )


def _parse_header(at: str) -> str:
    """Parse the header at ``at`` into byte order, type, dimensions, SRID and ``body`` offset.

    ``kind`` is null for an unknown byte order or type code, and for coordinates with M values.
    """
    little_endian = f"{_bytes(at, 1)} = X'01'"
    code = f"(_code & {~(Z_FLAG | SRID_FLAG)}L)"
    has_srid = f"_code & {SRID_FLAG}L != 0L"
    kind = f"get(array({sql_string_list(KINDS)}), int({code} % {_PLAIN_Z}L) - 1)"
    srid = f"int(shiftright(shiftleft({_read_uint32(f'{at} + 5L', little_endian)}, 32), 32))"
    fields = f"""named_struct(
        'little', {little_endian},
        'kind', IF({_bytes(at, 1)} <= X'01' AND {code} < {2 * _PLAIN_Z}L, {kind}, NULL),
        'dimensions', IF(_code & {Z_FLAG}L != 0L OR {code} >= {_PLAIN_Z}L, 3, 2),
        'srid', IF({has_srid}, {srid}, NULL),
        'body', {at} + IF({has_srid}, 9L, 5L))"""
    return geo.let("_code", _read_uint32(f"{at} + 1L", little_endian), fields)


def _read_item_count(header: str) -> str:
    """Read the item count at the start of a geometry's body; null if too large for the input."""
    count = _read_uint32(f"{header}.body", f"{header}.little")
    return f"CASE WHEN 4L * {count} <= bigint(length(_wkb)) THEN {count} END"


def _paths_of_member() -> tuple[str, str]:
    """Return the first path offset and the path count of the line or polygon ``_head``."""
    is_polygon = "_head.kind = 'Polygon'"
    return (
        f"_head.body + IF({is_polygon}, 4L, 0L)",
        f"IF({is_polygon}, {_read_item_count('_head')}, 1L)",
    )


def _path_end(at: str) -> str:
    return (
        f"{at} + 4L + bigint(8 * _head.dimensions) * {_read_uint32(at, '_head.little')}"
    )


def _member_end() -> str:
    """Return the end offset of ``_head``; null if its type or SRID conflicts with its parent."""
    first_offset, count = _paths_of_member()
    end = f"aggregate(array_repeat(0, int({count})), {first_offset}, (_at, _) -> {_path_end('_at')})"
    same_srid = "coalesce(_head.srid, _wkb_outer.srid) <=> _wkb_outer.srid"
    matches_parent = f"_head.kind = replace(_wkb_outer.kind, 'Multi') AND {same_srid}"
    return f"CASE WHEN {matches_parent} THEN {end} END"


def _item_offsets(
    first_offset: str, count: str, next_offset: Callable[[str], str]
) -> str:
    """Return the start offsets of ``count`` items and the final end offset; null past the input."""
    block_offsets = f"""aggregate(
        array_repeat(0, int(least(_left, {_BLOCK}L))),
        array(element_at(element_at(_blocks, -1), -1)),
        (_block, _) -> concat(_block, array({next_offset("element_at(_block, -1)")})))"""
    return f"""flatten(aggregate(
        sequence({count}, 0L, -{_BLOCK}L),
        array(array({first_offset})),
        (_blocks, _left) -> concat(_blocks, array(slice({block_offsets}, 2, {_BLOCK})))))"""


def _path(at: str) -> str:
    """Decode the vertices after the count at ``at``. Little-endian hex digits are reversed."""
    digits = "hex(substring(_wkb, _place, 8))"
    raw = f"bigint(conv(IF(_head.little, reverse({digits}), {digits}), 16, -10))"
    ordinates = f"transform(sequence(int({at}) + 4, int({_path_end(at)}) - 8, 8), _place -> {raw})"
    ordinates = f"transform({ordinates}, _raw -> IF(_head.little, {_swap_nibbles('_raw')}, _raw))"
    ordinates = f"transform({ordinates}, _bits -> {_bits_to_double('_bits')})"
    z = "CASE WHEN _head.dimensions = 3 THEN nanvl(_numbers[_n + 2], double(NULL)) END"
    vertex = geo.vertex("_numbers[_n]", "_numbers[_n + 1]", z)
    vertices = (
        f"transform(sequence(0, size(_numbers) - 1, _head.dimensions), _n -> {vertex})"
    )
    return f"IF({_bytes(at, 4)} = X'00000000', array(), {geo.let('_numbers', ordinates, vertices)})"


def valid_geometry_or_null(geometry: str) -> str:
    """Return the geometry if paths have enough finite vertices and rings are closed; else null."""
    is_valid_path = f"size(_p) >= 4 AND {geo.is_closed('_p')}"
    is_valid_path = f"IF(_shape.kind LIKE '%Polygon', {is_valid_path}, size(_p) >= 2)"
    all_finite = f"forall(_p, _v -> {geo.is_finite('_v')})"
    is_valid = f"forall(flatten(_shape.parts), _p -> {is_valid_path} AND {all_finite})"
    is_supported = f"_shape.kind IN ({SUPPORTED_KINDS})"
    return geo.let(
        "_shape", geometry, f"IF({is_supported} AND {is_valid}, _shape, NULL)"
    )


def _start_offsets(offsets: str) -> str:
    return f"slice({offsets}, 1, size({offsets}) - 1)"


def _bytes(at: str, size: int) -> str:
    return f"substring(_wkb, try_cast({at} AS int), {size})"


def _read_uint32(at: str, little_endian: str) -> str:
    reversed_bytes = ", ".join(_bytes(f"{at} + {n}L", 1) for n in (3, 2, 1, 0))
    return f"bigint(conv(hex(IF({little_endian}, concat({reversed_bytes}), {_bytes(at, 4)})), 16, 10))"


def _swap_nibbles(number: str) -> str:
    """Swap the nibbles of each byte, which turns reversed hex digits into reversed bytes."""
    low = f"{number} & {_LOW_NIBBLES}"
    high = f"shiftright({number}, 4) & {_LOW_NIBBLES}"
    return f"(shiftleft({low}, 4) | ({high}))"


def _ints_to_hex(numbers: str, size: int) -> str:
    """Hex-encode an array of integers, ``size`` bytes each, in the byte order of ``_form``."""
    big, little = (
        f"lpad(hex({n}), {2 * size}, '0')" for n in ("_i", _swap_nibbles("_i"))
    )
    return f"array_join(transform({numbers}, _i -> IF(_form.big, {big}, reverse({little}))), '')"


def _bits_to_double(bits: str) -> str:
    exponent = f"(shiftright({bits}, {_FRACTION_BITS}) & 2047)"
    fraction = f"({bits} & {2**_FRACTION_BITS - 1})"
    mantissa = f"({fraction} + IF({exponent} = 0, 0, {2**_FRACTION_BITS}))"
    finite = f"{mantissa} * pow(2D, greatest({exponent}, 1) - {_EXPONENT_BIAS + _FRACTION_BITS})"
    non_finite = f"double(IF({fraction} = 0, 'Infinity', 'NaN'))"
    return f"IF({bits} < 0, -1D, 1D) * IF({exponent} = 2047, {non_finite}, {finite})"


def _double_to_bits(number: str) -> str:
    """Compute a double's IEEE 754 bits from its offset in ULPs from the nearest power of two.

    Below that power of two, a ULP is half as large. Null becomes NaN.
    """
    exponent = f"greatest(rint(log2(abs({number}))), {2 - _EXPONENT_BIAS}D)"
    exponent = f"least({exponent}, {_EXPONENT_BIAS}D)"
    relative_offset = f"(abs({number}) / pow(2D, _power) - 1)"
    ulps = f"bigint(least({relative_offset}, 2 * {relative_offset}, 1D) * {2**_FRACTION_BITS})"
    magnitude = (
        f"shiftleft(bigint(_power) + {_EXPONENT_BIAS}, {_FRACTION_BITS}) + {ulps}"
    )
    sign = (
        f"IF(IF({number} = 0, pow({number}, -1D), {number}) < 0, shiftleft(1L, 63), 0L)"
    )
    is_missing = f"{number} IS NULL OR isnan({number})"
    return f"IF({is_missing}, {_NAN_BITS}, {sign} | {geo.let('_power', exponent, magnitude)})"
