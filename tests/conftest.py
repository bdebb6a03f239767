"""Shared fixtures: a small local Spark session and the test databases."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from mapseam.operators import skew
from tests import tables
from tests.bruteforce.world import ReferenceDatabase
from tests.scene import SCENE


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "3")
        # Results must not depend on the session's time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The tables are tiny, so startup and compilation dominate the run time.
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.retainedExecutions", "5")
        .config("spark.driver.memory", "2g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -Xmn300m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def village(data_root):
    """Return the smallest provided database (scale factor 0.001)."""
    return ReferenceDatabase(data_root / "sf0.001")


@pytest.fixture(scope="session")
def town(data_root):
    """Return the provided database with ten times the area of ``village`` (scale factor 0.01)."""
    return ReferenceDatabase(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tangle(tmp_path_factory):
    """Generate a database of random lines with touches, overlaps, duplicates, nulls and unusual codes."""
    return ReferenceDatabase(
        tables.write_database(
            tmp_path_factory.mktemp("tangle"), **tables.tangle(seed=2)
        )
    )


@pytest.fixture(scope="session")
def scene(tmp_path_factory):
    """Write a database small enough to verify by hand and return its folder."""
    return tables.write_database(tmp_path_factory.mktemp("scene"), **SCENE)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def layer(spark):
    """Return a factory that builds a layer DataFrame from geometries, keyed sequentially from 0."""

    def make_layer(*geometries):
        rows = [tables.feature(key, shape) for key, shape in enumerate(geometries)]
        table = tables.to_arrow_table("breaklines", rows).select(
            ["identificador", "geometria"]
        )
        return spark.createDataFrame(table)

    return make_layer


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and auto-broadcast so tiny tables are shuffled like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def crowded(monkeypatch):
    """Lower the skew threshold so a few rows trigger cell subdivision and join salting."""
    monkeypatch.setattr(skew, "KEY_CAPACITY", 4)
    monkeypatch.setattr(skew, "SAMPLE_RATE", 1.0)
