"""Builders for small test databases. Coordinates are relative to the (EAST, NORTH) origin."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from mapseam.model import ROAD_LEVEL, ROAD_TYPE, SRID, STRUCTURE_TYPE, WATER_LEVEL

EAST, NORTH = 300_000, 3_400_000
START_TIME = datetime(2024, 3, 1, tzinfo=UTC)

_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_VERTEX_TYPE = pa.struct({axis: pa.float64() for axis in "xyz"})
_GEOMETRY_TYPE = pa.struct(
    {
        "kind": _TEXT,
        "srid": pa.int32(),
        "parts": pa.list_(pa.list_(pa.list_(_VERTEX_TYPE))),
    }
)


def _layer_columns(*text_columns):
    common_columns = {
        "geometria": _GEOMETRY_TYPE,
        "lot_id": _LONG,
        "captured_at": _TIME,
    }
    return {
        "identificador": _LONG,
        **dict.fromkeys(text_columns, _TEXT),
        **common_columns,
    }


TABLE_COLUMNS = {
    "contours": _layer_columns(),
    "roads": _layer_columns(ROAD_LEVEL, ROAD_TYPE, "nome"),
    "road_edges": _layer_columns(),
    "breaklines": _layer_columns(),
    "water_axes": _layer_columns(WATER_LEVEL, "nome"),
    "water_areas": _layer_columns(),
    "structures": _layer_columns(STRUCTURE_TYPE),
    "connectors": {"gid": _LONG, "geom": _GEOMETRY_TYPE},
    "road_links": dict.fromkeys(
        ("id", "seg_via_rodov_id", "via_rodov_limite_id"), _LONG
    ),
    "connector_uploads": {
        "upload_id": _LONG,
        "file_name": _TEXT,
        "text_format": _TEXT,
        "srid": pa.int32(),
        "geom_text": _TEXT,
        "attrs": pa.list_(pa.struct({"label": _TEXT, "content": _TEXT})),
    },
    "road_edits": {
        "edit_id": _LONG,
        "identificador": _LONG,
        "edit_kind": _TEXT,
        "edited_at": _TIME,
        "received_at": _TIME,
        **dict.fromkeys(("editor", ROAD_LEVEL, ROAD_TYPE), _TEXT),
        "geometria": _GEOMETRY_TYPE,
        "lot_id": _LONG,
    },
}

# Synthetic upload payloads; most are deliberately malformed.
WKT_EDGE_CASES = [
    None,
    "",
    "LINESTRING EMPTY",
    "MULTILINESTRING (EMPTY)",
    "MULTILINESTRING ()",
    "POINT (1 2)",
    "LINESTRING (1 2)",
    "LINESTRING (1 2, 3 4",
    "LINESTRING (1 2, 3 4) x",
    "LINESTRING (1 2, 3 4,)",
    "LINESTRING ((1 2, 3 4))",
    "LINESTRING (1 2, 3 4), (5 6, 7 8)",
    "LINESTRING (1 2 3, 4 5 6)",
    "LINESTRING Z (1 2, 4 5)",
    "LINESTRING M (1 2 3, 4 5 6)",
    "LINESTRING (1 2, NaN 4)",
    "LINESTRING (1 2, 1e999 4)",
    "LINESTRING (1 2, 3d 4)",
    "LINESTRING (1 2, 3-4)",
    "MULTILINESTRING (1 2, 3 4)",
    "MULTILINESTRING ((1 2, 3 4) (5 6, 7 8))",
    "MULTILINESTRING ((1 2, 3 4), (5 6))",
    "\n linestring\tz( +1. .5 -3E+2 ,\r\n4e0 5 6 ) \n",
    "MultiLineString(( 1 2,3 4 ) , (5 6,7 8,5 6))",
]
GEOJSON_EDGE_CASES = [
    None,
    "",
    "null",
    "[]",
    '{"type": "LineString"}',
    '{"type": "LineString", "coordinates": []}',
    '{"type": "MultiLineString", "coordinates": [[]]}',
    '{"type": "LineString", "coordinates": [[1, 2]]}',
    '{"type": "LineString", "coordinates": [[1, 2], [3]]}',
    '{"type": "LineString", "coordinates": [[1, 2], [3, 4, 5]]}',
    '{"type": "LineString", "coordinates": [[1, 2, 3, 4], [5, 6, 7, 8]]}',
    '{"type": "LineString", "coordinates": [[1, 2, null], [3, 4, null]]}',
    '{"type": "LineString", "coordinates": [[1, 2, []], [3, 4, []]]}',
    '{"type": "LineString", "coordinates": [[1, 2], ["3", 4]]}',
    '{"type": "LineString", "coordinates": [[1, 2], [true, 4]]}',
    '{"type": "LineString", "coordinates": [[1, 2], [NaN, 4]]}',
    '{"type": "LineString", "coordinates": [[1, 2], [3, 4], 5]}',
    '{"type": "LineString", "coordinates": "[[1, 2], [3, 4]]"}',
    '{"type": "LineString", "coordinates": [[[1, 2], [3, 4]]]}',
    '{"type": "LineString", "coordinates": [[1, 2], [3, 4]]',
    '{"type": "LineString", "coordinates": [[1, 2], [3, 4]]} x',
    '{"type": "LineString", "coordinates": [[1, 2], [3, 4]]}]',
    '{"type": "LineString", "coordinates": [[1, 2], [3, 4]]}, null]',
    '[{"type": "LineString", "coordinates": [[1, 2], [3, 4]]}]',
    "{'type': 'LineString', 'coordinates': [[1, 2], [3, 4]]}",
    '{"type": "MultiLineString", "coordinates": [[1, 2], [3, 4]]}',
    '{"type": "MultiLineString", "coordinates": [[[1, 2], [3, 4]], [[1, 2, 3], [4, 5, 6]]]}',
    '{"type": "Polygon", "coordinates": [[[1, 2], [3, 4], [5, 2], [1, 2]]]}',
    ' {"bbox": {"type": 1},\n"coordinates" : [ [1e0,2.5, -3], [3,4,5] ], "type": "LineString"}\n',
]


def path(coords, z=None):
    """Parse 'x y, x y z, ...' or coordinate tuples into vertices; ``z`` is the default height."""
    points = (
        (item.split() for item in coords.split(","))
        if isinstance(coords, str)
        else coords
    )
    ordinates = ([*map(float, item), z] for item in points)
    return [{"x": EAST + xyz[0], "y": NORTH + xyz[1], "z": xyz[2]} for xyz in ordinates]


def line(*paths, z=5.0, srid=SRID):
    kind = "MultiLineString" if len(paths) > 1 else "LineString"
    return {
        "kind": kind,
        "srid": srid,
        "parts": [[path(coords, z)] for coords in paths],
    }


def polygon(*rings, z=5.0):
    return {
        "kind": "Polygon",
        "srid": SRID,
        "parts": [[path(coords, z) for coords in rings]],
    }


def feature(key, geometry, **columns):
    return {"identificador": key, "geometria": geometry, **columns}


def road(key, geometry, level="0", kind="1", **columns):
    return feature(key, geometry, **{ROAD_LEVEL: level, ROAD_TYPE: kind}, **columns)


def edit(edit_id, key, kind, hour, geometry=None, level="0", road_type="1"):
    edited_at = None if hour is None else START_TIME + timedelta(hours=hour)
    metadata = {
        "edit_id": edit_id,
        "edit_kind": kind,
        "edited_at": edited_at,
        "received_at": START_TIME,
    }
    return road(key, geometry, level, road_type, **metadata)


def geometries(df):
    """Return the geometries of a DataFrame, sorted by feature ID."""
    return df.toArrow().sort_by("identificador")["geometria"].to_pylist()


def to_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), pa.schema(TABLE_COLUMNS[name]))


def write_database(folder, **tables):
    """Write every table to ``folder`` as Parquet; omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in TABLE_COLUMNS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


class StreamingDatabase:
    """A test database whose ``road_edits`` table is a directory that accepts new files."""

    def __init__(self, folder, tables):
        self.data_dir = str(folder)
        self.folder = Path(folder, "road_edits.parquet")
        self.folder.mkdir(parents=True)
        for name in TABLE_COLUMNS.keys() - {"road_edits"}:
            pq.write_table(
                to_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
            )

    def deliver(self, *edits):
        file_path = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(to_arrow_table("road_edits", edits), file_path)


def tangle(seed):
    """Generate random tables on a coarse grid, so lines often touch, overlap or nearly touch."""
    rng = random.Random(seed)

    def random_walk(steps, closed=False):
        x, y = rng.randrange(14), rng.randrange(14)
        points = []
        for _ in range(steps + 1):
            jitter = rng.choice(
                [0] * 12 + [2**-12, 2**-8, -(2**-7), 2**-5, 2**-4, 0.375]
            )
            points.append((200 + 8 * x + jitter, 200 + 8 * y + rng.choice([0, jitter])))
            x = x + rng.randint(-2, 2)
            y = y + rng.randint(-2, 2)
        return points + points[:1] * closed

    def square(x, y, size):
        return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]

    def assign_heights(geometry, level):
        for vertex in (
            v for rings in geometry["parts"] for ring in rings for v in ring
        ):
            vertex["z"] = level()
        return geometry

    def random_line(level=lambda: rng.choice([0.0, 4.375, 5.0, 10.0, 31.0, -999.0])):
        walks = [
            random_walk(rng.randint(1, 5), rng.random() < 0.2)
            for _ in range(rng.choice([1, 1, 2]))
        ]
        return assign_heights(
            line(*walks), level if rng.random() < 0.75 else lambda: None
        )

    def random_contour():
        height = rng.choice([0.0, 5.0, 5.0, 5.0, 10.0, 12.5])
        if rng.random() < 0.25:
            corner = 200 + 8 * rng.randrange(6)
            return line(square(corner, corner, 8 * rng.randint(1, 9)), z=height)
        return random_line(lambda: height)

    def random_polygon(z=5.0):
        parts = []
        for _ in range(rng.choice([1, 1, 2])):
            x, y = 200 + 8 * rng.randrange(12), 200 + 8 * rng.randrange(12)
            shell = rng.choice(
                [square(x, y, 32), random_walk(rng.randint(2, 4), closed=True)]
            )
            holes = [
                square(x + 8 * rng.randrange(5), y + 8 * rng.randrange(3), 8)
                for _ in "ab"
            ]
            parts += polygon(shell, *holes[: rng.randrange(3)], z=z)["parts"]
        return {
            "kind": "MultiPolygon" if parts[1:] else "Polygon",
            "srid": SRID,
            "parts": parts,
        }

    def make_keyed_geometries(count, factory):
        geoms = [factory() for _ in range(count)]
        reversed_parts = [[ring[::-1] for ring in rings] for rings in geoms[1]["parts"]]
        geoms += [
            geoms[0],
            {**geoms[1], "parts": reversed_parts},
            {**geoms[0], "parts": []},
            None,
        ]
        return zip(rng.sample(range(2 * len(geoms)), len(geoms)), geoms)

    def make_layer(count, factory, **choices):
        choices |= {"lot_id": [1, 2, None], "captured_at": [START_TIME, None]}
        return [
            feature(
                key,
                geom,
                **{name: rng.choice(values) for name, values in choices.items()},
            )
            for key, geom in make_keyed_geometries(count, factory)
        ]

    def random_edit(edit_id):
        point = {"kind": "Point", "srid": SRID, "parts": [[path("1 1")]]}
        invalid_geoms = [None, point, line(), line("1 1, 2 2", srid=4326)]
        return edit(
            edit_id,
            rng.choice([None, *range(24)]),
            rng.choice(["insert", "update"] * 4 + ["delete", "delete", "Update", None]),
            rng.choice([None, *range(0, 90, 9)]),
            random_line() if rng.random() < 0.8 else rng.choice(invalid_geoms),
            rng.choice(levels),
            rng.choice(types),
        ) | {"lot_id": rng.choice([1, None])}

    def to_wkt_or_geojson(points):
        points = [[EAST + x, NORTH + y] for x, y in points]
        wkt_coords = ", ".join(f"{x} {y}" for x, y in points)
        geojson = json.dumps({"type": "LineString", "coordinates": points})
        return rng.choice([("wkt", f"LINESTRING ({wkt_coords})"), ("geojson", geojson)])

    levels = ["0"] * 6 + ["1", "-1", " 0", None]
    types = ["1"] * 5 + ["6", "7", "06", "", None]
    names = [None, "", " Rua  Nova ", 'São "João"\nda \\ Mata ']
    payloads = [("wkt", text) for text in WKT_EDGE_CASES] + [
        ("geojson", text) for text in GEOJSON_EDGE_CASES
    ]
    payloads += [to_wkt_or_geojson(random_walk(2)) for _ in range(10)] + [
        ("WKT", "LINESTRING (1 2, 3 4)")
    ]
    attrs = [None, [], [{"label": "DESCRIÇÃO", "content": "X"}, {"label": None}, None]]
    edits = [random_edit(edit_id) for edit_id in range(60)]
    return {
        "contours": make_layer(36, random_contour),
        "roads": make_layer(
            22, random_line, **{ROAD_LEVEL: levels, ROAD_TYPE: types, "nome": names}
        ),
        "road_edges": make_layer(22, random_line),
        "breaklines": make_layer(22, random_line),
        "water_axes": make_layer(
            60, random_line, **{WATER_LEVEL: levels, "nome": names}
        ),
        "water_areas": make_layer(10, random_polygon),
        "structures": make_layer(
            6, lambda: random_polygon(None), **{STRUCTURE_TYPE: ["6", "6", "1", None]}
        ),
        "connectors": [
            {"gid": key, "geom": geom}
            for key, geom in make_keyed_geometries(12, random_line)
        ],
        "road_links": [
            {
                "id": key,
                "seg_via_rodov_id": rng.choice([None, *range(30)]),
                "via_rodov_limite_id": rng.choice([None, *range(30)]),
            }
            for key in rng.sample(range(300), 90)
        ],
        "connector_uploads": [
            {
                "upload_id": key,
                "file_name": "upload.txt",
                "text_format": text_format,
                "srid": rng.choice([SRID] * 8 + [4326, None]),
                "geom_text": text,
                "attrs": rng.choice(attrs),
            }
            for key, (text_format, text) in enumerate(payloads)
        ],
        "road_edits": edits + edits[::7],
    }
