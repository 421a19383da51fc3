"""Scalar functions and small operators on rows built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sirenscope.functions.scaling import congestion_band
from sirenscope.functions import (
    date_label,
    day_literal,
    explode_vertices,
    line_points,
    midnight_epoch,
    positive_or_zero,
    scale_between,
    seconds_between,
    shift_days,
    utc_date,
    utc_hour,
    utc_weekday,
)
from sirenscope.operators.filters import around_date, filter_county, segment_keyed
from sirenscope.operators.inspect import date_extent, distinct_values, preview, row_count

UTC = dt.timezone.utc


def test_utc_buckets_ignore_session_zone(spark):
    original = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        ts = [dt.datetime(2021, 3, 11, 23, 59, 59, 900000, tzinfo=UTC), dt.datetime(2021, 3, 12, 0, 0, tzinfo=UTC)]
        df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
        got = df.select(utc_date("t").alias("d"), utc_hour("t").alias("h"), utc_weekday("t").alias("w")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert [(r.d, r.h, r.w) for r in got] == [(dt.date(2021, 3, 11), 23, 4), (dt.date(2021, 3, 12), 0, 5)]


def test_seconds_between_truncates_each_side(spark):
    a = dt.datetime(2021, 3, 1, 8, 10, 0, 200000, tzinfo=UTC)
    b = dt.datetime(2021, 3, 1, 8, 15, 0, 900000, tzinfo=UTC)
    df = spark.createDataFrame([(a, b)], "a timestamp, b timestamp")
    assert df.select(seconds_between("a", "b")).first()[0] == 300


def test_epochs_labels_and_days(spark):
    df = spark.createDataFrame([(dt.date(2021, 3, 1),)], "d date")
    row = df.select(
        midnight_epoch("d").alias("e"),
        date_label("d").alias("l"),
        date_label(F.lit(1615507200), epoch=True).alias("le"),
        shift_days("d", -10).alias("s"),
        day_literal("2017-01-01").alias("p"),
    ).first()
    assert (row.e, row.l, row.le, row.s, row.p) == (1614556800, "2021-03-01", "2021-03-12", dt.date(2021, 2, 19), dt.date(2017, 1, 1))


def test_marker_scaling_edge_cases(spark):
    df = spark.createDataFrame([(100.0,), (200.0,), (None,), (float("nan"),)], "m double")
    got = df.select(positive_or_zero(scale_between(F.col("m"), F.lit(100.0), F.lit(200.0))).alias("s")).collect()
    assert [r.s for r in got] == [2.0, 10.0, 0.0, 0.0]
    flat = df.select(positive_or_zero(scale_between(F.col("m"), F.lit(5.0), F.lit(5.0))).alias("s")).collect()
    assert {r.s for r in flat} == {0.0}


def test_vertices_and_filters(spark):
    roads = spark.createDataFrame(
        [
            (10, "DAVIDSON", [[-87.0, 36.0], [-86.5, 36.5], [-86.5, 36.5]]),
            (20, "Davidson", [[-86.0, 36.0]]),
            (30, "DAVIDSON ", [[-85.0, 35.0]]),
            (40, "DAVIDSON", []),
            (50, "DAVIDSON", None),
        ],
        "XDSegID long, County string, coords array<array<double>>",
    ).withColumn("geometry", line_points("coords")).drop("coords")
    got = explode_vertices(filter_county(roads)).collect()
    assert [(r.XDSegID, r.vertex_idx, r.lon, r.lat) for r in got] == [
        (10, 0, -87.0, 36.0), (10, 1, -86.5, 36.5), (10, 2, -86.5, 36.5)
    ]


def test_window_and_inspection(spark):
    days = [dt.date(2021, 3, 1) + dt.timedelta(days=i) for i in range(25)]
    df = spark.createDataFrame([(d, i % 3) for i, d in enumerate(days)], "date date, k int")
    kept = around_date(df, "2021-03-11", 10)
    assert kept.count() == 21
    ext = date_extent(kept).first()
    assert (ext.min_date, ext.max_date) == (dt.date(2021, 3, 1), dt.date(2021, 3, 21))
    assert row_count(df).first().n_rows == 25
    assert sorted(tuple(r) for r in distinct_values(df, "k").collect()) == [(0, 9), (1, 8), (2, 8)]
    assert [r.date for r in preview(df, 2, ("date",)).collect()] == days[:2]
    traffic = spark.createDataFrame([(1, 2.0)], "xd_id long, speed double")
    assert segment_keyed(traffic).columns == ["XDSegID", "speed"]


def test_congestion_bands_keep_null_apart(spark):
    rows = spark.createDataFrame([(None,), (0.0,), (0.05,), (0.95,), (1.0,)], "congestion double")
    assert [r[0] for r in rows.select(congestion_band("congestion")).collect()] == [None, 0.0, 0.0, 0.9, 0.9]
