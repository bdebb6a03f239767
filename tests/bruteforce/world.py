"""In-memory tables and derived data shared by the brute-force reference implementations."""

import json
import re
from collections import defaultdict
from functools import cache
from math import isfinite

import pyarrow.parquet as pq

from tests.bruteforce import plane
from tests.bruteforce.arrangement import Arrangement

ROAD_LEVEL_COLUMN = "valor_posicao_vertical_transportes"
ROAD_TYPE_COLUMN = "valor_tipo_troco_rodoviario"
SNAPPED_LAYERS = ("breaklines", "roads", "road_edges", "water_axes", "water_areas")
GROUND_LINE_LAYERS = ("breaklines", "roads", "water_axes")
LAYERS = ("contours", *SNAPPED_LAYERS, "structures")
LINEWORK_LAYERS = ("roads", "road_edges", "connectors")


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def segments_by_key(shapes):
    return {key: plane.segments(shape) for key, shape in shapes.items()}


def find_intersection_points(left, right):
    """Return ``(left key, right key, exact point)`` for each intersection of two shape dicts."""
    intersections = plane.find_intersections(
        segments_by_key(left), segments_by_key(right)
    )
    return [
        (*pair, point)
        for pair, point_sets in intersections.items()
        for point in set().union(*point_sets)
    ]


def crossings(features, contours):
    """Return ``(feature, contour, exact point, height)`` for each contour crossing."""
    contours_with_height = {
        key: shape for key, shape in contours.items() if plane.height(shape) is not None
    }
    return [
        (f, c, p, plane.height(contours[c]))
        for f, c, p in find_intersection_points(features, contours_with_height)
    ]


def find_covering_polygons(points, polygons):
    """Return the keys of the polygons that cover each point, including on their boundary."""
    keys = [key for key, shape in polygons.items() if shape]
    covering_keys = [[] for _ in points]
    for i, j in plane.find_candidate_pairs(
        [[p] for p in points], [plane.points(polygons[k]) for k in keys]
    ):
        if plane.in_polygon(points[i], polygons[keys[j]]):
            covering_keys[i].append(keys[j])
    return covering_keys


def round_linework(layers):
    return {
        (name, key, part): [plane.to_mm(v) for v in path]
        for name, shapes in layers.items()
        for key, shape in shapes.items()
        for part, _, path in shape
    }


def is_linkable(row):
    return row[ROAD_TYPE_COLUMN] not in (None, "6", "7")


def get_bordering_keys(face, layer):
    return {key for name, key, _ in face.owners if name == layer}


def link_faces(faces, roads):
    """Return ``(road, face, edge)`` links for each face; ``roads`` maps keys to road rows."""
    return [
        (road, face, edge)
        for face in faces
        for road in get_bordering_keys(face, "roads")
        if is_linkable(roads[road])
        for edge in get_bordering_keys(face, "road_edges")
    ]


def is_line(geometry):
    return (
        bool(geometry and geometry["parts"])
        and geometry["kind"] in ("LineString", "MultiLineString")
        and geometry["srid"] == 5016
    )


def is_valid(edit):
    is_line_upsert = edit["edit_kind"] in ("insert", "update") and is_line(
        edit["geometria"]
    )
    has_required_fields = (
        edit["identificador"] is not None and edit["edited_at"] is not None
    )
    return has_required_fields and (is_line_upsert or edit["edit_kind"] == "delete")


def get_latest_edits(edits):
    ordered = sorted(
        filter(is_valid, edits), key=lambda e: (e["edited_at"], e["edit_id"])
    )
    return {edit["identificador"]: edit for edit in ordered}


def parse_upload(upload):
    """Parse a WKT or GeoJSON upload into ``(kind, shape)``, or None if it is not a valid line."""
    try:
        parser = {"wkt": _read_wkt, "geojson": _read_geojson}[upload["text_format"]]
        kind, coordinates, allowed_dims = parser(upload["geom_text"])
        lines = {"LineString": [coordinates], "MultiLineString": coordinates}[kind]
        (n_dims,) = {len(position) for line in lines for position in line}
        ordinates = [n for line in lines for position in line for n in position]
    except (ValueError, TypeError, KeyError, AttributeError):
        return None
    if n_dims not in allowed_dims or min(map(len, lines)) < 2:
        return None
    if not all(type(n) in (int, float) and isfinite(n) for n in ordinates):
        return None
    return kind, [
        (n, 0, [(*p, None)[:3] for p in line]) for n, line in enumerate(lines)
    ]


def _read_geojson(text):
    geometry = json.loads(text)
    return geometry["type"], geometry["coordinates"], (2, 3)


def _read_wkt(text):
    is_multi, has_z, body = re.fullmatch(
        r"\s*(MULTI)?LINESTRING\s*(Z)?([-+.,()\sE0-9]*)", text.upper()
    ).groups()
    coordinates_json = "".join(
        {"(": "[", ")": "]", ",": ","}.get(token)
        or json.dumps(list(map(float, token.split())))
        for token in re.split(r"([(),])", body)
        if token.strip()
    )
    return (
        "MultiLineString" if is_multi else "LineString",
        json.loads(coordinates_json),
        (3 if has_z else 2,),
    )


class ReferenceDatabase:
    def __init__(self, folder):
        self.folder = str(folder)

    @cache
    def rows(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cache
    def keyed(self, name):
        return {next(iter(row.values())): row for row in self.rows(name)}

    @cache
    def shapes(self, name):
        column = "geom" if name == "connectors" else "geometria"
        return {
            key: plane.extract_paths(row[column])
            for key, row in self.keyed(name).items()
        }

    def select(self, name, predicate):
        return {
            key: self.shapes(name)[key]
            for key, row in self.keyed(name).items()
            if predicate(row)
        }

    def edits(self):
        return list(self.keyed("road_edits").values())

    def stored_pairs(self):
        return [
            (r["seg_via_rodov_id"], r["via_rodov_limite_id"])
            for r in self.rows("road_links")
        ]

    def edge_levels(self, link_pairs):
        roads = self.keyed("roads")
        return group_by_key(
            (edge, roads.get(road, {}).get(ROAD_LEVEL_COLUMN))
            for road, edge in link_pairs
        )

    def eligible(self, name, link_pairs=None):
        if name == "road_edges":
            levels = self.edge_levels(
                self.stored_pairs() if link_pairs is None else link_pairs
            )
            skipped = {
                edge for edge, codes in levels.items() if not {"0", None} & set(codes)
            }
            return self.select(name, lambda row: row["identificador"] not in skipped)
        column = {
            "roads": ROAD_LEVEL_COLUMN,
            "water_axes": "valor_posicao_vertical",
        }.get(name)
        return self.select(name, lambda row: not column or row[column] == "0")

    def culverts(self):
        return self.select("structures", lambda row: row["valor_tipo_obra_arte"] == "6")

    def targets(self, name, contours, link_pairs=None):
        layer_crossings = crossings(self.eligible(name, link_pairs), contours)
        if name != "water_areas":
            return layer_crossings
        masks = find_covering_polygons(
            [point for _, _, point, _ in layer_crossings], self.culverts()
        )
        return [crossing for crossing, keys in zip(layer_crossings, masks) if not keys]

    @cache
    def crossings(self, name):
        return self.targets(name, self.shapes("contours"))

    @cache
    def linework(self):
        return round_linework({name: self.shapes(name) for name in LINEWORK_LAYERS})

    @cache
    def arrangement(self):
        return Arrangement(self.linework())

    @cache
    def links(self):
        return link_faces(self.arrangement().faces, self.keyed("roads"))
