"""Tests for publishing, staging, backups and layer I/O."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from mapseam.catalogue import discover_jobs
from mapseam.errors import BackupError, LayerError, StorageError
from mapseam.model import EDITABLE_LAYERS, SRID
from mapseam.plans.exchange import import_connectors_wkt
from mapseam.plans.junctions import close_line_end_gaps
from mapseam.plans.recovery import backup_layers, list_versions, restore_layers
from mapseam.plans.validation import validate_layers
from mapseam.sources import database, scratch
from mapseam.sources.checks import check_columns
from mapseam.sources.database import Append, Database, Merge
from tests.faults import SimulatedCrash, list_scratch_folders, stop_before_commit
from tests.tables import feature, geometries, line, path, road, write_database

TRIANGLE = "0.0001 0, 9 0, 9 9, 0.0001 0"


def test_multi_table_publish_is_atomic(spark, scene, output):
    db = Database(spark, scene, output)
    db.publish({"one": spark.range(1), "two": spark.range(2)})
    failing_df = spark.range(3).selectExpr(
        "IF(id = 2, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(PySparkException, match="disk full"):
        db.publish({"one": spark.range(10), "two": failing_df})
    reopened_db = Database(spark, scene, output)
    assert [df.count() for df in reopened_db.read_all("one", "two").values()] == [1, 2]
    versions = (
        list_versions(spark, scene, output).filter("table_name = 'one'").collect()
    )
    assert [row.is_current for row in versions] == [True, False]
    assert [versions[0].folder] == reopened_db.folders("one")


def test_concurrent_writer_is_rejected(spark, scene, output):
    first_writer = Database(spark, scene, output)
    second_writer = Database(spark, scene, output)
    first_writer.publish({"numbers": spark.range(1)})
    with pytest.raises(StorageError, match="another job"):
        second_writer.publish({"numbers": spark.range(2)})


def test_compaction_preserves_merges_and_appends(spark, scene, output, monkeypatch):
    monkeypatch.setattr(database, "MAX_PENDING_MERGES", 2)
    monkeypatch.setattr(database, "APPENDS_PER_FOLDER", 2)
    db, expected = Database(spark, scene, output), {}
    for batch_id, (key, deleted) in enumerate(
        [(1, 0), (None, 0), (None, 0), (1, 1), (1, 0), (2, 1)]
    ):
        change_df = spark.range(1).selectExpr(
            f"int({key or 'NULL'}) AS key",
            f"{batch_id} AS value",
            f"{deleted} = 1 AS deleted",
        )
        db.publish({"keyed": Merge(change_df, ["key"]), "log": Append(change_df)})
        expected = {
            k: v
            for k, v in {**expected, key: batch_id}.items()
            if k != key or not deleted
        }
        assert sorted(db.read("keyed").collect(), key=lambda row: row[1]) == sorted(
            expected.items(), key=lambda row: row[1]
        )
    assert sorted(row.value for row in db.read("log").collect()) == list(range(6))
    assert len(db.folders("log")) == 2


def test_scratch_scope_stages_in_shared_folder_and_cleans_up_on_error(spark):
    scratch_before = list_scratch_folders(spark)
    with pytest.raises(SimulatedCrash), scratch.scratch_scope(spark):
        staged_df, row_count = scratch.stage_measured(spark.range(5))
        assert row_count == staged_df.count() == 5
        assert list_scratch_folders(spark) - scratch_before
        raise SimulatedCrash
    assert list_scratch_folders(spark) <= scratch_before


def test_rare_row_jobs_and_branches_run_only_for_nonempty_input(spark):
    main_df = spark.range(2)
    failing_df = spark.range(1).selectExpr("bigint(raise_error('ran')) AS id")
    empty_df, nonempty_df = (
        scratch.stage_rare_rows(spark.range(5, end)) for end in (5, 6)
    )
    assert scratch.stage_rare_rows(failing_df, stem_from=empty_df).count() == 0
    assert scratch.union_rare_branch(main_df, empty_df, lambda: failing_df) is main_df
    rare_df = scratch.stage_rare_rows(spark.range(7, 8), stem_from=nonempty_df)
    union_df = scratch.union_rare_branch(main_df, rare_df, lambda: rare_df)
    assert sorted(row.id for row in union_df.collect()) == [0, 1, 7]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert scratch.get_checkpoint_folder(configured_spark) == "hdfs:///shared"


def test_schema_errors_identify_missing_and_mistyped_columns(spark, scene, tmp_path):
    roads_df = Database(spark, scene).read("roads")
    check_columns("roads", roads_df.selectExpr("*", "1 AS extra"))
    with pytest.raises(LayerError, match="column geometria of table roads is string"):
        check_columns(
            "roads", roads_df.drop("geometria").selectExpr("*", "'' AS geometria")
        )
    data_dir = write_database(tmp_path)
    axes_table = pq.read_table(f"{data_dir}/water_axes.parquet").drop_columns(
        "valor_posicao_vertical"
    )
    pq.write_table(axes_table, f"{data_dir}/water_axes.parquet")
    with pytest.raises(
        LayerError, match="table water_axes has no column valor_posicao_vertical"
    ):
        validate_layers(spark, data_dir)
    with pytest.raises(LayerError, match="no table rivers"):
        Database(spark, data_dir).read("rivers")


@pytest.mark.parametrize("retyped", [False, True])
@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        ("validate_layers", "structures", "lot_id"),
        ("validate_layers", "water_axes", "nome"),
        ("backup_layers", "roads", "lot_id"),
        ("export_layers_geojson", "roads", "nome"),
        ("update_road_geometries", "roads", "nome"),
        ("update_road_geometries", "road_edits", "edited_at"),
        ("stream_road_upserts", "road_edits", "edit_kind"),
    ],
)
def test_schema_is_validated_before_any_write(
    spark, tmp_path, output, job, table, column, retyped
):
    data_dir = write_database(tmp_path / "data")
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet").drop_columns(column)
    if retyped:
        arrow_table = arrow_table.append_column(column, pa.array([], pa.float64()))
    pq.write_table(arrow_table, f"{data_dir}/{table}.parquet")
    message = (
        f"{column} of table {table}" if retyped else f"{table} has no column {column}"
    )
    with pytest.raises(LayerError, match=message):
        discover_jobs()[job](spark, data_dir, output)
    assert not Path(output).exists()


def test_report_retains_only_its_result_in_scratch_storage(spark, scene):
    scratch_before = list_scratch_folders(spark)
    report_df = discover_jobs()["road_network_components"](spark, scene)
    assert len(list_scratch_folders(spark) - scratch_before) == 1
    assert report_df.count() > 0


def test_backups_are_complete_and_atomic(spark, tangle, output):
    with stop_before_commit(1), pytest.raises(SimulatedCrash):
        backup_layers(spark, tangle.folder, output)
    with pytest.raises(BackupError, match="no backups"):
        restore_layers(spark, tangle.folder, output)
    backup_layers(spark, tangle.folder, output)
    db = Database(spark, tangle.folder, output)
    for name in EDITABLE_LAYERS:
        assert db.read(f"{name}_bk").toArrow().equals(db.read(name).toArrow())

    paths_before = set(Path(output).rglob("*"))
    with pytest.raises(BackupError, match="roads_bk"):
        backup_layers(spark, tangle.folder, output)
    assert set(Path(output).rglob("*")) == paths_before
    backup_layers(spark, tangle.folder, output, replace_backups=True)
    assert Database(spark, tangle.folder, output).folders("roads_bk") != db.folders(
        "roads_bk"
    )


def test_restore_is_idempotent_and_rejects_corrupt_backup(spark, scene, output):
    db = Database(spark, scene, output)
    roads_df, contours_df = db.read_all("roads", "contours").values()
    db.publish({"roads_bk": roads_df, "roads": roads_df.filter("identificador > 1")})
    with pytest.raises(BackupError, match="contours_bk"):
        restore_layers(spark, scene, output, ["roads", "contours"])
    db.publish({"contours_bk": contours_df})
    for expected_changes in (1, 0):
        assert (
            restore_layers(spark, scene, output).filter("was_changed").count()
            == expected_changes
        )
    assert Database(spark, scene, output).read("roads").collect() == roads_df.collect()

    next(Path(*db.folders("contours_bk")).glob("part-*")).write_bytes(b"")
    with pytest.raises(BackupError, match="incomplete: contours_bk"):
        restore_layers(spark, scene, output)


def test_import_loads_long_lines_and_quarantines_bad_records(spark, tmp_path, output):
    long_line = "LINESTRING (" + ", ".join(f"{n} 0" for n in range(30_000)) + ")"
    # The second WKT string is deliberately truncated.
    uploads = [
        {"upload_id": n, "text_format": "wkt", "srid": SRID, "geom_text": wkt}
        for n, wkt in enumerate([long_line, "LINESTRING (1 2,"])
    ]
    data_dir = write_database(tmp_path / "data", connector_uploads=uploads)
    for _ in range(2):
        loaded_df = import_connectors_wkt(spark, data_dir, output).filter(
            "status = 'loaded'"
        )
    assert [(row.gid, row.vertex_count) for row in loaded_df.collect()] == [(1, 30_000)]
    (rejected,) = (
        Database(spark, data_dir, output).read("rejected_wkt_uploads").collect()
    )
    assert (rejected.geom_text, rejected.status) == ("LINESTRING (1 2,", "bad_geometry")


def test_close_line_end_gaps_moves_endpoints_and_preserves_z(spark, tmp_path, output):
    data_dir = write_database(
        tmp_path / "data",
        roads=[road(1, line("0 0 1, 10 0 2")), road(2, line("10 0 3, 10 9 4"))],
        road_edges=[feature(1, line("30 0, 40 0", "10.03 0 6, 20 0.0004 7"))],
    )
    close_line_end_gaps(spark, data_dir, output)
    db = Database(spark, data_dir, output)
    assert geometries(db.read("repaired_roads")) == geometries(db.read("roads"))
    assert geometries(db.read("repaired_road_edges")) == [
        line("30 0, 40 0", "10 0 6, 20 0.0004 7")
    ]
