"""Ingest jobs keep and quarantine the right rows; the latest-version upsert is order-free and idempotent."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from sirenscope.plans import ingest
from sirenscope.sources.tables import INCIDENTS, TRAFFIC, WEATHER, load
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def test_incident_ingest_splits_rows(spark, odd, scratch):
    accepted = ingest.incident_ingest(spark, odd, os.path.join(scratch, "inc"))
    quarantine = spark.read.parquet(os.path.join(scratch, "inc", "quarantine"))
    raw = load(spark, odd, "incidents")
    assert quarantine.count() == raw.where("XDSegID IS NULL OR response_time_sec IS NULL OR response_time_sec < 0").count()
    reasons = {r.reason: r.n for r in quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert reasons["null_segment"] == raw.where("XDSegID IS NULL").count()
    assert reasons["null_response"] == raw.where("XDSegID IS NOT NULL AND response_time_sec IS NULL").count()
    assert reasons["negative_response"] == raw.where("XDSegID IS NOT NULL AND response_time_sec < 0").count()
    kept = raw.where("XDSegID IS NOT NULL AND response_time_sec >= 0")
    assert accepted.count() == kept.dropDuplicates(["incident_id", "load_time"]).count()
    assert any(name.startswith("date=") for name in os.listdir(os.path.join(scratch, "inc", "accepted")))
    assert accepted.columns == [*INCIDENTS.names, "date"]


def test_traffic_ingest_splits_rows(spark, odd, scratch):
    accepted = ingest.traffic_ingest(spark, odd, os.path.join(scratch, "tr"))
    quarantine = spark.read.parquet(os.path.join(scratch, "tr", "quarantine"))
    raw = load(spark, odd, "traffic")
    assert quarantine.count() == raw.where("speed IS NULL OR speed <= 0").count()
    assert accepted.count() == raw.where("speed > 0").distinct().count()
    assert accepted.columns == [*TRAFFIC.names, "date"]


def test_weather_ingest_relabels(spark, odd, scratch):
    accepted = ingest.weather_ingest(spark, odd, os.path.join(scratch, "w"))
    quarantine = spark.read.parquet(os.path.join(scratch, "w", "quarantine"))
    labels = {r.description for r in accepted.select("description").distinct().collect()}
    assert len(labels) <= 12 and "Clear Sky" in labels and None not in labels
    assert quarantine.where("description IS NULL").count() == load(spark, odd, "weather").where("description IS NULL").count()
    assert accepted.columns == [*WEATHER.names, "date", "hour"]


def _batches(spark, data_dir):
    raw = load(spark, data_dir, "incidents")
    # Three batches by position; repeats and revisions fall into different batches.
    indexed = raw.withColumn("_part", F.abs(F.xxhash64(*raw.columns)) % 3)
    return [indexed.where(F.col("_part") == i).drop("_part") for i in range(3)], raw
