"""File sources on small folders built by the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sirenscope.sources import read_geojson, read_parts, scan_prefix
from sirenscope.sources.tables import ROADS, WEATHER

UTC = dt.timezone.utc


def _weather_rows():
    t = dt.datetime(2021, 3, 1, 8, 0, tzinfo=UTC)
    return [
        ("KBNA", t, "Clear Sky", 1.0, 0.0, 5.0, 10.0, 0.0, "KBNA 010800Z"),
        ("KBNA", t, "Clear Sky", 1.0, 0.0, 5.0, 10.0, 0.0, "KBNA 010800Z"),
        ("KJWN", t, None, None, None, None, None, None, "KJWN 010800Z"),
        ("723271-99999", t, "Snow", -1.0, -2.0, 3.0, 1.0, None, "X"),
    ]


def test_part_scan_skips_markers_notes_strays_and_empty_parts(spark, scratch):
    folder = os.path.join(scratch, "weather")
    rows = _weather_rows()
    spark.createDataFrame(rows, WEATHER).repartition(2).write.parquet(folder)
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not data")
    # A made-up stray row that must not be read.
    stray = pa.table({"station_id": ["ZZZZ"], "timestamp_utc": pa.array([0], pa.timestamp("us", tz="UTC"))})
    pq.write_table(stray, os.path.join(folder, "other.parquet"))
    open(os.path.join(folder, "part-9.parquet"), "w").close()
    got = read_parts(spark, folder, schema=WEATHER).collect()
    assert sorted(map(_instants, got), key=repr) == sorted(map(_instants, rows), key=repr)


def _instants(row):
    """Row values with datetimes as epoch seconds (Spark returns local naive times)."""
    return tuple(v.timestamp() if isinstance(v, dt.datetime) else v for v in row)


def props(seg, county, name):
    return {"XDSegID": seg, "RoadName": name, "County": county, "FRC": 3, "Miles": 0.5, "Lanes": None, "Bearing": "N"}


def _features():
    line = {"type": "LineString", "coordinates": [[-87.0, 36.0], [-86.5, 36.5, 120.0]]}
    multi = {"type": "MultiLineString", "coordinates": [[[-87.0, 35.0], [-86.0, 35.0]]]}
    return [
        {"type": "Feature", "properties": props(10, "DAVIDSON", "Main St "), "geometry": line},
        {"type": "Feature", "properties": props(20, "Davidson", "Café Row"), "geometry": {"type": "LineString", "coordinates": []}},
        {"type": "Feature", "properties": props(30, None, None), "geometry": None},
        {"type": "Feature", "properties": props(50, "WILLIAMSON", "I-65"), "geometry": multi},
    ]


def _check_roads(df):
    assert df.schema == ROADS
    got = {r.XDSegID: r for r in df.collect()}
    assert set(got) == {10, 20, 30, 50}
    assert [tuple(v) for v in got[10].geometry] == [(-87.0, 36.0), (-86.5, 36.5)]
    assert got[10].RoadName == "Main St " and got[10].Lanes is None
    assert got[20].geometry == [] and got[20].RoadName == "Café Row" and got[20].County == "Davidson"
    assert got[30].geometry is None and got[30].County is None
    assert got[50].geometry is None


def test_geojson_collection_and_lines(spark, scratch):
    coll = os.path.join(scratch, "roads.geojson")
    with open(coll, "w", encoding="utf-8") as fh:
        json.dump({"type": "FeatureCollection", "features": _features()}, fh, ensure_ascii=False)
    _check_roads(read_geojson(spark, coll, layout="collection"))
    lines = os.path.join(scratch, "roads.jsonl")
    with open(lines, "w", encoding="utf-8") as fh:
        for f in _features():
            fh.write(json.dumps(f, ensure_ascii=False) + "\n")
    _check_roads(read_geojson(spark, lines, layout="lines", partitions=3))


def test_prefix_listing(spark, scratch):
    for rel, data in (("a/x.bin", b"abc"), ("b/x.bin", b"defgh"), ("b/empty.bin", b"")):
        os.makedirs(os.path.dirname(os.path.join(scratch, rel)), exist_ok=True)
        with open(os.path.join(scratch, rel), "wb") as fh:
            fh.write(data)
    os.makedirs(os.path.join(scratch, "c/nothing"))
    got = sorted(scan_prefix(spark, scratch).collect())
    assert [(r.relative_path, r.name, r.length) for r in got] == [("a/x.bin", "x.bin", 3), ("b/x.bin", "x.bin", 5)]
    assert got[0].path != got[1].path and got[0].path.endswith("a/x.bin")


def test_tasks_share_a_collection_with_a_feature_a_line(spark, scratch):
    """Collections are read by lines where these hold whole features; others, and look-alikes, as documents."""
    features = [json.dumps(f) for f in _features()]
    spread = json.dumps({"type": "FeatureCollection", "features": _features()}, indent=1)
    texts = {
        "by_line": '{\n"type": "FeatureCollection",\n"name": "roads",\n"features": [\n' + ",\n".join(features) + "\n]\n}\n",
        "two_a_line": '{"type": "FeatureCollection", "features": [\n' + ", ".join(features[:2]) + "\n," + ", ".join(features[2:]) + "\n]}",
        "spread": spread,
        "one_line": json.dumps(json.loads(spread)),
        "first_beside_the_start": '{"type": "FeatureCollection", "features": [' + ",\n".join(features) + "]}",
        "not_in_features": '{"type": "FeatureCollection", "features": [' + ", ".join(features) + '], "removed": [\n' + features[0] + "\n]}",
    }
    for name, text in texts.items():
        folder = os.path.join(scratch, name)
        os.makedirs(folder)
        with open(os.path.join(folder, "roads.json"), "w") as fh:
            fh.write(text)
        for layout in ("collection", "any"):
            assert sorted(r.XDSegID for r in read_geojson(spark, folder, layout=layout).collect()) == [10, 20, 30, 50], (name, layout)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200b")
    try:
        tasks = read_geojson(spark, os.path.join(scratch, "by_line")).select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tasks > 1
