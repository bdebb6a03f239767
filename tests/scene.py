"""Test scene: three north-south contours, plus a kerbed road and water features at elevation 5."""

from mapseam.model import STRUCTURE_TYPE, WATER_LEVEL
from tests.tables import feature, line, polygon, road

SCENE = {
    "contours": [
        feature(1, line("20 -20, 20 80", z=10)),
        feature(2, line("60 -20, 60 80", z=20)),
        feature(3, line("100 -20, 100 80", z=30)),
    ],
    "roads": [
        road(1, line("0 0, 40 0"), nome="Rua Direita", lot_id=7),
        road(2, line("40 0, 80 0"), level="1"),
        road(3, line("80 0, 120 0"), level="1", kind="6"),
        road(4, None),
        road(5, line()),
    ],
    "road_edges": [
        feature(1, line("0 4, 40 4")),
        feature(2, line("0 -4, 80 -4")),
        feature(3, line("40 4, 80 4")),
        feature(4, line("80 4, 120 4")),
        feature(5, line("80 -4, 120 -4")),
        feature(6, line("0 10, 120.0004 10"), lot_id=7),
    ],
    "connectors": [
        {"gid": 1, "geom": line(*(f"{x} -4, {x} 4" for x in (0, 40, 80, 120)), z=None)}
    ],
    "road_links": [{"id": 1, "seg_via_rodov_id": 2, "via_rodov_limite_id": 6}],
    "breaklines": [
        feature(1, line("10 20, 30 24, 10 28")),
        feature(2, line("50 20, 60 24")),
        feature(3, line("100 20, 100 28")),
    ],
    "water_axes": [
        feature(1, line("0 32, 120 38"), **{WATER_LEVEL: "0"}),
        feature(2, line("0 42, 120 42"), **{WATER_LEVEL: "-1"}),
        feature(3, line("0 44, 120 44")),
    ],
    "water_areas": [
        feature(
            1,
            polygon(
                "10 50, 70 50, 70 70, 10 70, 10 50", "15 55, 15 65, 25 65, 25 55, 15 55"
            ),
        )
    ],
    "structures": [
        feature(
            1,
            polygon("58 48, 62 48, 62 50, 58 50, 58 48", z=None),
            **{STRUCTURE_TYPE: "6"},
        ),
        feature(
            2,
            polygon("58 68, 62 68, 62 72, 58 72, 58 68", z=None),
            **{STRUCTURE_TYPE: "1"},
        ),
    ],
}
