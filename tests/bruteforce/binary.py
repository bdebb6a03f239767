"""Reference encoders for well-known binary (WKB) and GeoPackage geometries."""

import struct
from math import nan

WKB_TYPE_CODES = {
    "Point": 1,
    "LineString": 2,
    "Polygon": 3,
    "MultiLineString": 5,
    "MultiPolygon": 6,
}


def pack(shape, big=False, plain=False, flip_members=False):
    """Encode a geometry as EWKB, or as ISO WKB if ``plain`` is set.

    ``flip_members`` writes the members of a multi-geometry in the opposite byte order.
    """
    if shape is None:
        return None
    parts = shape["parts"]
    member_kind = shape["kind"].removeprefix("Multi")
    has_z = any(v["z"] is not None for part in parts for path in part for v in path)

    def pack_values(big_endian, fmt, *values):
        return struct.pack("<>"[big_endian] + fmt, *values)

    def pack_header(big_endian, kind, *srid):
        if plain:
            return pack_values(
                big_endian, "BI", not big_endian, WKB_TYPE_CODES[kind] + 1000 * has_z
            )
        type_code = WKB_TYPE_CODES[kind] | has_z << 31 | len(srid) << 29
        return pack_values(
            big_endian, "BI" + "i" * len(srid), not big_endian, type_code, *srid
        )

    def pack_body(big_endian, paths):
        data = (
            pack_values(big_endian, "I", len(paths))
            if member_kind == "Polygon" or not paths
            else b""
        )
        for path in paths:
            coords = [
                nan if v[a] is None else v[a] for v in path for a in "xyz"[: 2 + has_z]
            ]
            data += pack_values(big_endian, f"I{len(coords)}d", len(path), *coords)
        return data

    if member_kind == shape["kind"] and len(parts) < 2:
        return pack_header(big, member_kind, shape["srid"]) + pack_body(
            big, parts[0] if parts else []
        )
    member_big = big ^ flip_members
    members = b"".join(
        pack_header(member_big, member_kind) + pack_body(member_big, paths)
        for paths in parts
    )
    return (
        pack_header(big, f"Multi{member_kind}", shape["srid"])
        + pack_values(big, "I", len(parts))
        + members
    )


def package(shape, big=False, box="xy"):
    """Encode a geometry as a GeoPackage blob, with an envelope over the ``box`` axes if non-empty."""
    if shape is None:
        return None
    points = [v for part in shape["parts"] for path in part for v in path]
    box = box if points else ""
    envelope = [
        func(v.get(axis) or 0 for v in points) for axis in box for func in (min, max)
    ]
    flags = (
        (not big) | ["", "xy", "xyz", "xym", "xyzm"].index(box) << 1 | (not points) << 4
    )
    header = struct.pack(
        "<>"[big] + f"2sBBi{len(envelope)}d", b"GP", 0, flags, shape["srid"], *envelope
    )
    return header + pack(shape, big, plain=True)
