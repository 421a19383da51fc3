"""Invariants between queries on clean and dirty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from sirenscope.plans import enrichment, maps, traffic
from sirenscope.sources.tables import load
from tests.conftest import data_root

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
def test_weather_pairing_loses_no_incident(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    cols = ["incident_id", "time_utc", "XDSegID", "response_time_sec"]
    incidents = load(spark, data_dir, "incidents").select(*cols)
    paired = enrichment.incident_weather(spark, data_dir).select(*cols)
    assert incidents.exceptAll(paired).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("make", [maps.response_map_by_date, maps.response_map_by_weather], ids=lambda f: f.__name__)
def test_marker_sizes_are_zero_or_in_range(spark, folder, make):
    markers = make(spark, os.path.join(data_root(), folder))
    bad = markers.where(~((F.col("marker_size") == 0) | F.col("marker_size").between(2.0, 10.0)))
    assert bad.count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_in_hour_is_a_same_hour_pair(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    first = traffic.traffic_first_in_hour(spark, data_dir)
    assert first.exceptAll(traffic.traffic_same_hour(spark, data_dir)).count() == 0
    assert first.count() == first.select("incident_id").distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_nearest_is_a_band_pair(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    nearest = traffic.traffic_nearest_reading(spark, data_dir)
    assert nearest.exceptAll(traffic.traffic_band_join(spark, data_dir)).count() == 0
    assert nearest.where(F.abs("delta_sec") > 300).count() == 0
