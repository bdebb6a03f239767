"""Tests that streaming results are unaffected by batching, replayed edits or interruptions."""

import random

import pytest

from mapseam.catalogue import discover_jobs
from mapseam.sources.database import Database
from mapseam.streaming.links import stream_relink_edited_roads
from mapseam.streaming.monitors import stream_stale_links
from mapseam.streaming.roads import (
    stream_edit_quarantine,
    stream_road_upserts,
    stream_snap_edited_roads,
)
from tests.scene import SCENE
from tests.tables import StreamingDatabase, edit, feature, line, path

STREAMING_JOBS = sorted(
    name for name, job in discover_jobs().items() if ".streaming." in job.__module__
)


def test_out_of_order_edit_does_not_restore_deleted_road(spark, tmp_path, output):
    source_db = StreamingDatabase(tmp_path / "data", SCENE)

    def upsert_and_read_road():
        stream_road_upserts(spark, source_db.data_dir, output)
        roads_df = Database(spark, source_db.data_dir, output).read("roads")
        return [
            (row.edit_id, row.nome)
            for row in roads_df.filter("identificador = 1").collect()
        ]

    assert upsert_and_read_road() == [(None, "Rua Direita")]
    source_db.deliver(edit(1, 1, "delete", hour=1000))
    assert upsert_and_read_road() == []
    source_db.deliver(edit(2, 1, "update", 1, line("0 0, 1 1")))
    assert upsert_and_read_road() == []
    source_db.deliver(edit(3, 1, "insert", 1000, line("0 0, 1 1")))
    assert upsert_and_read_road() == [(3, "Rua Direita")]


def test_stale_link_flag_is_cleared_when_level_change_is_reverted(
    spark, tmp_path, output
):
    source_db = StreamingDatabase(tmp_path / "data", SCENE)
    source_db.deliver(edit(1, 2, "update", 1, line("0 0, 1 1"), level="0"))
    assert (
        stream_stale_links(spark, source_db.data_dir, output).first().reason
        == "level_changed"
    )
    source_db.deliver(edit(2, 2, "update", 2, line("0 0, 1 1"), level="1"))
    assert stream_stale_links(spark, source_db.data_dir, output).isEmpty()


def test_every_edit_is_accepted_or_quarantined_exactly_once(spark, tangle, output):
    quarantined_df = stream_edit_quarantine(spark, tangle.folder, output)
    accepted_df = Database(spark, tangle.folder, output).read("accepted_edits")
    processed_ids = [
        row.edit_id for df in (accepted_df, quarantined_df) for row in df.collect()
    ]
    assert sorted(processed_ids) == sorted(tangle.keyed("road_edits"))


def test_only_vertices_missing_from_contours_are_pending(spark, tmp_path, output):
    source_db = StreamingDatabase(tmp_path / "data", SCENE)
    source_db.deliver(edit(1, None, "insert", None, line("20 80, 30 70, 70 70")))
    stream_snap_edited_roads(spark, source_db.data_dir, output)
    pending_df = Database(spark, source_db.data_dir, output).read(
        "pending_contour_points"
    )
    (point,) = pending_df.toArrow()["geometria"].to_pylist()
    assert point["parts"] == [[path("60 70 20")]]
