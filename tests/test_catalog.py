"""Tests for layers stored as catalog tables."""

from unittest.mock import patch
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException

from mapseam.errors import BackupError, LayerError
from mapseam.plans import catalog
from mapseam.plans.catalog import link_named_tables, snap_tables_in_place
from mapseam.plans.stored_links import road_edge_levels
from mapseam.sources import named_tables
from mapseam.sources.binary_layers import decode_layer, encode_layer
from mapseam.sources.database import Database
from mapseam.sources.named_tables import open_table, replace_tables
from tests.faults import SimulatedCrash, list_scratch_folders
from tests.tables import geometries, line, polygon

NAMES = {"roads": "roads", "contours": "contours"}


@pytest.fixture
def schema(spark, scene, tmp_path):
    name = f"topo_{uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {name} LOCATION '{tmp_path / 'live'}'")
    for table, df in (
        Database(spark, scene).read_all(*NAMES, "road_edges", "road_links").items()
    ):
        df.write.saveAsTable(f"{name}.{table}")
    return name


@pytest.fixture
def snap(spark, schema, tmp_path):
    def run(tables=NAMES, **options):
        backup_args = f"{schema}_bk", str(tmp_path / "backup")
        return snap_tables_in_place(
            spark, schema, "roads", *backup_args, tables=tables, **options
        )

    return run


def test_jobs_read_catalog_tables(spark, scene, schema):
    by_name, by_path = (
        road_edge_levels(spark, source) for source in (f"catalog:{schema}", scene)
    )
    assert sorted(by_name.collect()) == sorted(by_path.collect())
    with pytest.raises(LayerError, match="no table breaklines"):
        Database(spark, f"catalog:{schema}").read("breaklines")


def test_invalid_tables_fail_before_any_write(spark, schema, snap):
    with pytest.raises(LayerError, match=f"no table {schema}.curva_de_nivel"):
        snap({"roads": "roads"})
    with pytest.raises(LayerError, match=f"{schema}.road_edges has no column valor_"):
        snap(NAMES | {"roads": "road_edges"})
    assert not spark.catalog.databaseExists(f"{schema}_bk")


@pytest.mark.parametrize("notes_before_the_stop", [1, 2])
def test_interrupted_run_resumes_from_original_backups(
    spark, scene, schema, snap, notes_before_the_stop
):
    scratch_before = list_scratch_folders(spark)
    calls_left = [catalog._note] * notes_before_the_stop

    def record_progress_or_crash(*args):
        if not calls_left:
            raise SimulatedCrash
        calls_left.pop()(*args)

    with patch.object(catalog, "_note", record_progress_or_crash), pytest.raises(
        SimulatedCrash
    ):
        snap()
    snap()
    with pytest.raises(BackupError, match="roads_bk"):
        snap()
    originals = Database(spark, scene).read_all(*NAMES)
    for name, df in originals.items():
        assert sorted(spark.table(f"{schema}_bk.{name}_bk").collect()) == df.collect()
    roads = originals["roads"]
    snapped = spark.table(f"{schema}.roads")
    assert (
        sorted(snapped.drop("geometria").collect()) == roads.drop("geometria").collect()
    )
    assert geometries(snapped) == [line("0 0, 20 0 10, 40 0"), *geometries(roads)[1:]]
    assert list_scratch_folders(spark) <= scratch_before


def test_backups_are_replaced_only_when_requested(spark, schema, snap):
    snap()
    first_run_rows = sorted(spark.table(f"{schema}.contours").collect())
    assert sorted(spark.table(f"{schema}_bk.contours_bk").collect()) != first_run_rows
    snap(replace_backups=True)
    assert sorted(spark.table(f"{schema}_bk.contours_bk").collect()) == first_run_rows


def test_failed_write_leaves_tables_unchanged_and_cleans_up(spark, schema, tmp_path):
    roads = f"{schema}.roads"
    contours = f"{schema}.contours"
    rows_before = [spark.table(name).collect() for name in (roads, contours)]
    files = set(tmp_path.rglob("*"))
    tables = spark.catalog.listTables(schema)
    failing = spark.table(contours).filter(
        "identificador < 3 OR boolean(raise_error('disk full'))"
    )
    with pytest.raises(PySparkException, match="disk full"):
        replace_tables(spark, {roads: spark.table(roads).limit(1), contours: failing})
    assert [
        open_table(spark, name).collect() for name in (roads, contours)
    ] == rows_before
    assert (set(tmp_path.rglob("*")), spark.catalog.listTables(schema)) == (
        files,
        tables,
    )


def test_crash_between_table_swaps_leaves_both_intact(spark, schema, snap):
    contours = spark.table(f"{schema}.contours").collect()
    go_live = named_tables._StagingTable.go_live

    def crash_on_contours(staging_table):
        if staging_table.live == f"{schema}.contours":
            raise SimulatedCrash
        go_live(staging_table)

    with patch.object(
        named_tables._StagingTable, "go_live", crash_on_contours
    ), pytest.raises(SimulatedCrash):
        snap()
    assert geometries(spark.table(f"{schema}.roads"))[0] == line("0 0, 20 0 10, 40 0")
    assert spark.table(f"{schema}.contours").collect() == contours
    snap()
    assert geometries(spark.table(f"{schema}.contours"))[0] == line(
        "20 -20, 20 0, 20 80", z=10
    )
    assert geometries(spark.table(f"{schema}_bk.roads_bk"))[0] == line("0 0, 40 0")
    assert len(spark.catalog.listTables(schema)) == 4


def test_partitioned_table_swap_recovers_from_crash(spark, schema):
    name, original_sql = f"{schema}.lots", spark.sql
    df = spark.range(6).selectExpr("id", "id % 2 AS lot")
    df.write.partitionBy("lot").saveAsTable(name)

    def crash_on_second_rename(statement):
        if statement.endswith(f"RENAME TO {name}"):
            raise SimulatedCrash
        return original_sql(statement)

    with patch.object(spark, "sql", crash_on_second_rename), pytest.raises(
        SimulatedCrash
    ):
        replace_tables(spark, {name: df.filter("id > 3").select("lot", "id")})
    assert sorted(open_table(spark, name).collect()) == [(4, 0), (5, 1)]
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == 2


def test_linking_overwrites_stale_tables_using_edge_geometry_format(
    spark, scene, schema, tmp_path
):
    db = Database(spark, scene)
    target_schema = f"{schema}_links"
    tables = {
        "roads": "roads",
        "road_edges": "kerbs",
        "road_links": "a",
        "unlinked_edges": "b",
    }
    encode_layer(db.read("road_edges")).write.saveAsTable(f"{schema}.kerbs")
    with pytest.raises(LayerError, match=f"no table {schema}.connection_road"):
        link_named_tables(spark, schema, target_schema, tables=tables)
    with pytest.raises(LayerError, match="must differ"):
        link_named_tables(
            spark, schema, schema, tables=tables | {"unlinked_edges": "KERBS"}
        )
    assert not spark.catalog.databaseExists(target_schema)

    db.read("connectors").write.saveAsTable(f"{schema}.connection_road")
    named_tables.create_schema(spark, target_schema, str(tmp_path / "results"))
    db.read("road_links").write.saveAsTable(f"{target_schema}.a")
    links = link_named_tables(spark, schema, target_schema, tables=tables)
    expected = [(1, 1, 1), (2, 1, 2), (3, 2, 2), (4, 2, 3)]
    assert sorted(row[:3] for row in links.collect()) == expected
    faces = spark.table(f"{target_schema}.a").selectExpr(
        "id AS identificador", "geom AS geometria"
    )
    assert geometries(decode_layer(faces))[0] == polygon(
        "0 0, 40 0, 40 4, 0 4, 0 0", z=None
    )
    unlinked = spark.table(f"{schema}.kerbs").filter("identificador > 3")
    assert sorted(spark.table(f"{target_schema}.b").collect()) == unlinked.collect()
