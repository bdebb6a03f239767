"""Brute-force expected results for the road linework, link and edit jobs."""

from collections import Counter
from itertools import pairwise, product
from math import dist, floor

from tests.bruteforce import plane
from tests.bruteforce.arrangement import Arrangement, edge_length
from tests.bruteforce.world import (
    ROAD_LEVEL_COLUMN,
    LINEWORK_LAYERS,
    ROAD_TYPE_COLUMN,
    get_bordering_keys,
    group_by_key,
    is_linkable,
    is_valid,
    link_faces,
    parse_upload,
    round_linework,
    get_latest_edits,
)


def _size(shape):
    return len(plane.points(shape)), plane.length(shape)


def _count_link_pairs(links):
    return Counter((road, edge) for road, _, edge in links)


def link_roads_to_edges(db):
    areas = {id(face): face.area / 1e6 for face in db.arrangement().faces}
    return [(road, edge, areas[id(face)]) for road, face, edge in db.links()]


def unlinked_road_edges(db):
    linked = {edge for _, _, edge in db.links()}
    return [
        (key, row["lot_id"], *_size(db.shapes("road_edges")[key]))
        for key, row in db.keyed("road_edges").items()
        if key not in linked
    ]


def merge_links_into_stored(db):
    computed = _count_link_pairs(db.links())
    stored = group_by_key(
        (p, k) for p, k in zip(db.stored_pairs(), db.keyed("road_links"))
    )
    for pair in {*computed, *(pair for pair in stored if None not in pair)}:
        outcome = (
            "added"
            if not stored[pair]
            else "confirmed" if computed[pair] else "unconfirmed"
        )
        yield *pair, outcome, min(stored[pair], default=None), computed[pair]


def relink_with_uploaded_connectors(db):
    uploads = {
        key: parse_upload(row)[1]
        for key, row in db.keyed("connector_uploads").items()
        if row["srid"] == 5016 and parse_upload(row)
    }
    faces = Arrangement(db.linework() | round_linework({"uploads": uploads})).faces
    before = _count_link_pairs(db.links()).keys()
    after = _count_link_pairs(link_faces(faces, db.keyed("roads"))).keys()
    return [(*pair, "gained" if pair in after else "lost") for pair in before ^ after]


def unlinked_edge_reasons(db):
    faces = group_by_key(
        (e, f)
        for f in db.arrangement().faces
        for e in get_bordering_keys(f, "road_edges")
    )
    features_with_lines = {
        key[:2] for key, path in db.linework().items() if len(set(path)) > 1
    }
    for key, *_ in unlinked_road_edges(db):
        reasons = {
            "no_line": ("road_edges", key) not in features_with_lines,
            "no_face": not faces[key],
            "excluded_road": any(
                get_bordering_keys(face, "roads") for face in faces[key]
            ),
            "no_road": True,
        }
        yield key, next(filter(reasons.get, reasons)), len(faces[key])


def ambiguous_road_faces(db):
    for face in db.arrangement().faces:
        roads = sorted(
            k
            for k in get_bordering_keys(face, "roads")
            if is_linkable(db.keyed("roads")[k])
        )
        edges = sorted(get_bordering_keys(face, "road_edges"))
        if len(roads) > 1 and edges:
            yield roads, edges, face.area / 1e6


def unused_connectors(db):
    used = set().union(*(face.owners for face in db.arrangement().faces))
    return [
        (*key[1:], plane.path_length(path) / 1000)
        for key, path in db.linework().items()
        if key[0] == "connectors" and key not in used
    ]


def road_surface_widths(db):
    links = group_by_key((road, (face, edge)) for road, face, edge in db.links())
    lengths = group_by_key(
        (key[:2], plane.path_length(p) / 1000) for key, p in db.linework().items()
    )
    for key in db.select("roads", is_linkable):
        faces = {id(face): face for face, _ in links[key]}.values()
        area = sum((face.area / 1e6 for face in faces), 0.0)
        length = sum(lengths["roads", key])
        edges = {edge for _, edge in links[key]}
        yield key, len(faces), len(edges), area, area / length if length else None


def build_road_faces(db):
    for face in db.arrangement().faces:
        min_corner = (
            float(value / 1000) for value in plane.bounding_box(face.rings[0])[:2]
        )
        yield face.area / 1e6, face.perimeter / 1000, len(face.rings) - 1, *min_corner


def node_road_linework(db):
    for (a, b), owners in db.arrangement().edges.items():
        counts = Counter(name for name, _ in {owner[:2] for owner in owners})
        yield *(float(value / 1000) for value in (*a, *b)), *(
            counts[name] for name in LINEWORK_LAYERS
        )


def dangles_and_cut_lines(db):
    network = db.arrangement()
    bridges_by_feature = group_by_key(
        (o[:2], edge) for edge in network.bridges for o in network.edges[edge]
    )
    for feature, edges in bridges_by_feature.items():
        dangles = set(edges) & network.dangles
        yield *feature, *(
            sum(map(edge_length, s)) / 1000 for s in (dangles, set(edges) - dangles)
        )


def merge_road_linework(db):
    return [
        (
            *key,
            len(plane.remove_repeated_vertices(path)),
            plane.path_length(path) / 1000,
            path[0] == path[-1],
        )
        for key, path in db.linework().items()
        if len(set(path)) > 1
    ]


def flatten_connectors(db):
    return [row[1:5] for row in merge_road_linework(db) if row[0] == "connectors"]


def round_road_edges_to_grid(db):
    for key, shape in db.shapes("road_edges").items():
        for part, _, path in shape:
            vertices = plane.remove_repeated_vertices(
                [(*plane.to_mm(v), v[2]) for v in path]
            )
            if len(vertices) > 1:
                yield from (
                    (key, part, pos, *vertex) for pos, vertex in enumerate(vertices)
                )


def _line_ends(db):
    return [
        (key, name, path[index], path[0] == path[-1])
        for key, path in db.linework().items()
        if len(set(path)) > 1
        for name, index in (("first", 0), ("last", -1))
    ]


def linework_gaps(db):
    endpoints = [end for end in _line_ends(db) if not end[3]]
    segments = [
        (k, s)
        for k, path in db.linework().items()
        for s in pairwise(plane.remove_repeated_vertices(path))
    ]
    distances = group_by_key(
        (endpoints[i][:2], plane.distance(endpoints[i][2], *segments[j][1]))
        for i, j in plane.find_candidate_pairs(
            [[end[2]] for end in endpoints], [s for _, s in segments], 500
        )
        if endpoints[i][0] != segments[j][0]
    )
    return [
        (*key, name, min(mm) / 1000)
        for (key, name), mm in distances.items()
        if 0 < min(mm) < 500
    ]


def close_line_end_gaps(db):
    endpoints = group_by_key(
        (point, (*key, name)) for key, name, point, _ in _line_ends(db)
    )
    points = [[point] for point in endpoints]
    candidate_pairs = (
        (*points[i], *points[j])
        for i, j in plane.find_candidate_pairs(points, points, 50)
    )
    for cluster in plane.components(
        endpoints, (pair for pair in candidate_pairs if dist(*pair) < 50)
    ):
        anchor = min(cluster, key=lambda point: (-len(endpoints[point]), point))
        size = sum(len(endpoints[point]) for point in cluster)
        yield from (
            (*end, *anchor, size)
            for p in cluster
            if p != anchor
            for end in endpoints[p]
        )


def unnoded_road_crossings(db):
    ground_roads = db.eligible("roads")
    segments = group_by_key(
        (key, segment)
        for (name, key, _), path in db.linework().items()
        if name == "roads" and key in ground_roads
        for segment in pairwise(plane.remove_repeated_vertices(path))
    )
    vertices = {
        key: {end for segment in items for end in segment}
        for key, items in segments.items()
    }
    for (a, b), point_sets in plane.find_intersections(segments, segments).items():
        if unnoded := set().union(*point_sets) - (vertices[a] & vertices[b]):
            yield a, b, len(unnoded)


def road_network_components(db):
    shapes = db.shapes("roads")
    roads_by_vertex = group_by_key(
        (plane.to_mm(v), key) for key in shapes for v in plane.points(shapes[key])
    )
    for members in plane.components(
        shapes, (p for ids in roads_by_vertex.values() for p in pairwise(ids))
    ):
        component_id = min(members)
        yield from ((key, component_id, len(members)) for key in members)


def road_edge_levels(db):
    levels = db.edge_levels(db.stored_pairs())
    for key in db.keyed("road_edges"):
        n_ground = levels[key].count("0")
        n_unknown = levels[key].count(None)
        n_other = len(levels[key]) - n_ground - n_unknown
        is_snapped = bool(n_ground or n_unknown or not n_other)
        yield key, n_ground, n_unknown, n_other, is_snapped, bool(n_ground and n_other)


def edges_without_stored_link(db):
    linked = {edge for _, edge in db.stored_pairs()}
    return [
        (key, row["lot_id"], _size(db.shapes("road_edges")[key])[0])
        for key, row in db.keyed("road_edges").items()
        if key not in linked
    ]


def stored_link_integrity(db):
    roads = db.shapes("roads")
    edges = db.shapes("road_edges")
    seen = set()
    for key, (road, edge) in sorted(zip(db.keyed("road_links"), db.stored_pairs())):
        problems = {
            "null_id": None in (road, edge),
            "unknown_road": road not in roads,
            "unknown_edge": edge not in edges,
            "repeat": (road, edge) in seen,
            "no_geometry": not (roads.get(road) and edges.get(edge)),
        }
        seen.add((road, edge))
        if any(problems.values()):
            yield key, next(filter(problems.get, problems)), None
            continue
        distance = plane.shape_distance(
            plane.segments(edges[edge]), plane.segments(roads[road])
        )
        if distance > 25:
            yield key, "far", distance


def _midpoint(path):
    remaining = plane.path_length(path) / 2
    for a, b in pairwise(plane.to_2d(path)):
        if remaining <= dist(a, b):
            return tuple(
                p + (q - p) * remaining / (dist(a, b) or 1) for p, q in zip(a, b)
            )
        remaining -= dist(a, b)


def nearest_roads_for_edges(db):
    shapes = db.shapes("road_edges")
    keys = [key for key, _, n_vertices in edges_without_stored_link(db) if n_vertices]
    midpoints = [[_midpoint(shapes[key][0][2])] for key in keys]
    roads = db.select("roads", is_linkable)
    segments = [
        (key, segment)
        for key, shape in roads.items()
        for segment in plane.segments(shape)
    ]
    distances = group_by_key(
        (
            (keys[i], segments[j][0]),
            round(1000 * plane.distance(*midpoints[i], *segments[j][1])),
        )
        for i, j in plane.find_candidate_pairs(
            midpoints, [segment for _, segment in segments], 26
        )
    )
    nearby_roads = group_by_key(
        (e, (min(mm), road)) for (e, road), mm in distances.items() if min(mm) <= 25000
    )
    return [
        (edge, rank, road, mm)
        for edge, candidates in nearby_roads.items()
        for rank, (mm, road) in enumerate(sorted(candidates)[:3], 1)
    ]


def update_road_geometries(db):
    latest_updates = get_latest_edits(
        edit for edit in db.edits() if edit["edit_kind"] == "update"
    )
    for key, row in db.keyed("roads").items():
        source = latest_updates.get(key, row)
        shape = plane.extract_paths(source["geometria"])
        yield key, source.get("edit_id"), row[ROAD_LEVEL_COLUMN], row["nome"], *_size(
            shape
        )


def _get_roads_after_edits(db):
    rows = db.keyed("roads") | get_latest_edits(db.edits())
    return {key: row for key, row in rows.items() if row.get("edit_kind") != "delete"}


def compact_area_store(db):
    """Return the expected file statistics, assuming all roads fit in a single file."""
    sort_keys, boxes = [], []
    for key, row in _get_roads_after_edits(db).items():
        spatial_key = "none"
        if vertices := plane.points(plane.extract_paths(row["geometria"])):
            boxes.append(box := plane.bounding_box(vertices))
            extent = max(box[2] - box[0], box[3] - box[1])
            size_class = next(n for n in range(16) if extent <= 4096 * 16**n)
            z_order_bits = (floor(box[n % 2] / 128) >> (n // 2) & 1 for n in range(36))
            spatial_key = f"{(size_class << 36) + sum(bit << n for n, bit in enumerate(z_order_bits)):012X}"
        sort_keys.append(f"{spatial_key}:{key}")
    box = plane.bounding_box([corner for box in boxes for corner in (box[:2], box[2:])])
    return [(min(sort_keys), len(sort_keys), len(sort_keys) - len(boxes), *box)]


def stream_road_upserts(db):
    return [
        (
            key,
            row.get("edit_id"),
            row[ROAD_LEVEL_COLUMN],
            row[ROAD_TYPE_COLUMN],
            *_size(plane.extract_paths(row["geometria"])),
        )
        for key, row in _get_roads_after_edits(db).items()
    ]


def stream_relink_edited_roads(db):
    roads = _get_roads_after_edits(db)
    layers = {name: db.shapes(name) for name in LINEWORK_LAYERS}
    layers["roads"] = {
        key: plane.extract_paths(row["geometria"]) for key, row in roads.items()
    }
    links = link_faces(Arrangement(round_linework(layers)).faces, roads)
    return [(*pair, count) for pair, count in _count_link_pairs(links).items()]


def stream_edit_quarantine(db):
    for edit in db.edits():
        if not is_valid(edit):
            geometry = edit["geometria"] or {}
            reasons = {
                "no_id": edit["identificador"] is None,
                "no_time": edit["edited_at"] is None,
                "bad_edit_kind": edit["edit_kind"] not in ("insert", "update"),
                "no_geometry": not geometry.get("parts"),
                "not_a_line": geometry.get("kind")
                not in ("LineString", "MultiLineString"),
                "wrong_srid": True,
            }
            yield edit["edit_id"], edit["identificador"], next(
                filter(reasons.get, reasons)
            )


def stream_stale_links(db):
    roads = db.keyed("roads")
    latest_edits = get_latest_edits(db.edits())
    for key, (road, edge) in zip(db.keyed("road_links"), db.stored_pairs()):
        if road in roads and (edit := latest_edits.get(road)):
            if edit["edit_kind"] == "delete":
                yield key, edge, edit["edit_id"], "road_deleted"
            elif edit[ROAD_LEVEL_COLUMN] != roads[road][ROAD_LEVEL_COLUMN]:
                yield key, edge, edit["edit_id"], "level_changed"


def _get_covering_tiles(shape):
    if not shape:
        return set()
    west, south, east, north = (
        floor(value / 250) for value in plane.bounding_box(plane.points(shape))
    )
    return set(product(range(west, east + 1), range(south, north + 1)))


def stream_stale_tiles(db):
    edits_by_tile = group_by_key(
        (tile, edit)
        for edit in filter(is_valid, db.edits())
        for tile in _get_covering_tiles(db.shapes("roads").get(edit["identificador"]))
        | _get_covering_tiles(
            edit["edit_kind"] != "delete" and plane.extract_paths(edit["geometria"])
        )
    )
    for tile, edits in edits_by_tile.items():
        roads = {edit["identificador"] for edit in edits}
        yield *tile, len(edits), len(roads), max(edit["edited_at"] for edit in edits)
