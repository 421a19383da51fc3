"""Stored traffic lookups, means kept up to date load by load, and the last reading before an incident."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from sirenscope.operators.lookup import LookupStore
from sirenscope.operators.upkeep import ResponseMeans
from sirenscope.plans.common import UTC, station_weather, utc_days
from sirenscope.plans.response import response_means_upkeep
from sirenscope.sources.tables import load


def test_one_segment_and_week_reads_few_files(spark, sf_mid, scratch):
    store = LookupStore(spark, os.path.join(scratch, "traffic"), "xd_id", "measurement_tstamp")
    store.write(load(spark, sf_mid, "traffic"))
    files = len(spark.read.parquet(store.path + "/rows").inputFiles())
    start, end = utc_days("2021-07-12", 7)
    assert files >= 60
    assert len(store.find(402118450, start, end).inputFiles()) <= files / 16
    assert len(store.find(402118450).inputFiles()) <= files / 4
    assert len(store.find(None, start, end).inputFiles()) <= files / 4
    assert store.find(-1, start, end).count() == 0


def test_lookup_store_keeps_an_empty_table(spark, sf_small, scratch):
    traffic = load(spark, sf_small, "traffic")
    store = LookupStore(spark, os.path.join(scratch, "none"), "xd_id", "measurement_tstamp")
    store.write(traffic.limit(0))
    assert store.find(1).collect() == [] and store.find().schema == traffic.schema


def test_any_order_of_loads_gives_the_same_means(spark, sf_small, scratch):
    incidents, weather = load(spark, sf_small, "incidents"), station_weather(spark, sf_small)
    loads = [incidents.filter(F.pmod(F.xxhash64("incident_id", "load_time"), F.lit(3)) == i) for i in range(3)]
    kept = ResponseMeans.create(spark, os.path.join(scratch, "means"))
    for i in (2, 0, 1, 0):
        kept.apply(loads[i], weather)
    rows = lambda df: sorted(map(repr, df.selectExpr("* except (avg_response_time_sec)", "round(avg_response_time_sec, 6)").collect()))
    assert rows(kept.means()) == rows(response_means_upkeep(spark, sf_small))


def test_a_revision_rewrites_its_old_and_new_day_only(spark, scratch):
    at = lambda day, hour=8: dt.datetime(2021, 3, day, hour, tzinfo=UTC)
    table = lambda *rows: spark.createDataFrame(rows, "incident_id long, load_time timestamp, time_utc timestamp, XDSegID long, response_time_sec double")
    weather = spark.createDataFrame([(at(1), "Snow"), (at(1), "Snow"), (at(3), None)], "timestamp_utc timestamp, description string")
    kept = ResponseMeans.create(spark, os.path.join(scratch, "means"))
    first = table((1, at(4), at(1), 7, 100.0), (2, at(4), at(1), 7, 400.0), (3, at(4), at(2), 7, None), (4, at(4), at(2), None, 5.0))
    assert [d.day for d in kept.apply(first, weather)] == [1, 2]
    assert kept.apply(first, weather) == []
    # Incident 1 moves to another day and segment; an older version of incident 2 changes nothing.
    revised = table((1, at(5), at(3), 8, 50.0), (2, at(3), at(6), 9, 1.0))
    assert [d.day for d in kept.apply(revised, weather)] == [1, 3]
    got = {(r.mean, r.XDSegID, r.date and r.date.day, r.description): tuple(r)[4:] for r in kept.means().collect()}
    assert got == {
        ("day", 7, 1, None): (2, 2, 400.0),
        ("day", 7, 2, None): (1, 0, None),
        ("day", None, 2, None): (1, 1, 5.0),
        ("day", 8, 3, None): (1, 1, 50.0),
        ("weather", 7, None, "Snow"): (2, 2, 400.0),
        ("weather", 7, None, None): (1, 0, None),
        ("weather", None, None, None): (1, 1, 5.0),
        ("weather", 8, None, None): (1, 1, 50.0),
    }
