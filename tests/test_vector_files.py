"""Tests for connector file ingestion: rejection reasons and splitting large files across tasks."""

import csv
import gzip
import io
import json
import random

import pyarrow.parquet as pq
import pytest
from mapseam.plans.exchange import load_connector_files
from mapseam.sources.database import Database
from tests.faults import list_scratch_folders
from tests.tables import to_arrow_table, line

LINESTRING = {"type": "LineString", "coordinates": [[1, 2], [4, 6]]}
EMPTY_LINESTRING = LINESTRING | {"coordinates": []}
WKT = '"LINESTRING (1 2, 4 6)"'


def make_geojson_feature(geometry=LINESTRING, **properties):
    return {"type": "Feature", "properties": properties, "geometry": geometry}


def make_feature_collection(*features, system=None, **options):
    crs = {"crs": {"type": "name", "properties": {"name": system}}} if system else {}
    return json.dumps(
        {"type": "FeatureCollection", "features": features} | crs, **options
    )


# Synthetic test files; most deliberately use the wrong SRID or are malformed.
FILES_BY_STATUS = {
    "loaded": {
        "plain.geojson": make_feature_collection(
            make_geojson_feature(Código="007"),
            make_geojson_feature(None),
            make_geojson_feature(EMPTY_LINESTRING),
        ),
        "a [b] 100%+.json": "﻿"
        + make_feature_collection(
            make_geojson_feature(), system="urn:ogc:def:crs:EPSG::5016"
        ),
        "url.json": make_feature_collection(
            system="http://www.opengis.net/def/crs/EPSG/0/5016"
        ),
        "single.geojson": json.dumps(
            make_geojson_feature(GEOM=1.5, nested={"a": [{}]})
        ),
        "sequence.geojsonl": f"\x1e{json.dumps(make_geojson_feature() | {'links': [{}]})}\n"
        * 2,
        "nothing.geojsonl": "",
        "codes.csv": f'CÓDIGO,wkt\r\n06,{WKT}\r\n\r\n007,"srid=5016;{WKT[1:]}\r\n"",\r\n',
    },
    "wrong_srid": {
        "degrees.geojson": make_feature_collection(
            make_geojson_feature(), system="urn:ogc:def:crs:EPSG::4326"
        ),
        "named.geojson": make_feature_collection(
            system="urn:ogc:def:crs:OGC:1.3:CRS84"
        ),
        "mixed.csv": f"WKT\n{WKT}\nSRID=3763;LINESTRING EMPTY\n",
    },
    "malformed": {
        "other.json": '{"hello": 1}',
        "bare.geojson": json.dumps(LINESTRING),
        "list.geojson": json.dumps([make_geojson_feature()]),
        "number.geojson": make_feature_collection(
            make_geojson_feature(), 5, make_geojson_feature()
        ),
        "geometries.geojson": make_feature_collection(LINESTRING),
        "elsewhere.geojson": make_feature_collection()[:-1]
        + f', "more": [{json.dumps(make_geojson_feature())}]}}',
        "cut.geojson": make_feature_collection(
            make_geojson_feature(), system="EPSG:4326"
        )[:-1],
        "twice.geojson": make_feature_collection(make_geojson_feature()) * 2,
        "begun.geojsonl": json.dumps(make_geojson_feature()) + "\n{",
        "void.geojson": "",
        "one vertex.geojson": make_feature_collection(
            make_geojson_feature(),
            make_geojson_feature(LINESTRING | {"coordinates": [[1, 2]]}),
        ),
        "no y.geojson": make_feature_collection(
            make_geojson_feature(LINESTRING | {"coordinates": [[1, 2], [3, None]]})
        ),
        "no parts.geojson": make_feature_collection(
            make_geojson_feature({"type": "LineString"})
        ),
        "clash.geojson": make_feature_collection(
            make_geojson_feature(Nome="a", NOME="b")
        ),
        "point.csv": "WKT\nPOINT EMPTY\n",
        "open quote.csv": f"WKT\n{WKT[:-1]}\n",
        "ragged.csv": f"WKT,a\n{WKT}\n",
        "no lines.csv": "a,b\n1,2\n",
        "latin.csv": f"WKT,a\n{WKT},\udce9\n",
    },
}


def test_each_file_is_fully_loaded_or_rejected_with_reason(spark, tmp_path, output):
    input_dir = tmp_path / "delivery"
    scratch_before = list_scratch_folders(spark)
    input_dir.mkdir()
    expected = {
        name: status for status, files in FILES_BY_STATUS.items() for name in files
    }
    for name, status in expected.items():
        (input_dir / name).write_bytes(
            FILES_BY_STATUS[status][name].encode(errors="surrogateescape")
        )
    (input_dir / "packed.csv.gz").write_bytes(gzip.compress(f"WKT\n{WKT}\n".encode()))
    parquet_files = {
        "short.parquet": line("1 1"),
        "foreign.parquet": line("1 1, 2 2", srid=3763),
    }
    for name, shape in parquet_files.items():
        pq.write_table(
            to_arrow_table("connectors", [{"gid": 1, "geom": shape}]), tmp_path / name
        )
    expected |= {
        "packed.csv.gz": "loaded",
        **dict(zip(parquet_files, ("malformed", "wrong_srid"))),
    }

    input_paths = [str(tmp_path / name) for name in ("delivery", *parquet_files)]
    load_results = load_connector_files(spark, output, input_paths).collect()
    assert {row.file.rpartition("/")[2]: row.status for row in load_results} == expected
    assert all((row.reason is None) == (row.status == "loaded") for row in load_results)
    connectors_df = Database(spark, output, output).read("connectors")
    assert connectors_df.columns == [
        "gid",
        "código",
        "source_geom",
        "nested",
        "geom",
        "source_file",
    ]
    rows = connectors_df.collect()
    assert sorted(row.gid for row in rows) == list(range(1, 12))
    assert sum(row.record_count or 0 for row in load_results) == 11
    assert sorted(row.código for row in rows if row.código is not None) == [
        "",
        "007",
        "007",
        "06",
    ]
    assert {row.geom.srid for row in rows if row.geom} == {5016}
    assert list_scratch_folders(spark) <= scratch_before
