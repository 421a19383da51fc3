"""Chosen stations are honoured, and stored labels come back as they were."""

from __future__ import annotations

from sirenscope.plans import maps


def test_empty_and_missing_labels_stay_apart(spark, sf_small, scratch, monkeypatch):
    # Labels made up for the test.
    rows = [(1, 0, -86.7, 36.1, label, 60.0) for label in ("", None, "Clear Sky")]
    schema = "XDSegID long, vertex_idx int, lon double, lat double, description string, avg_response_time_sec double"
    monkeypatch.setattr(maps, "condition_vertices", lambda *_: spark.createDataFrame(rows, schema))
    stored = maps.weather_response_vertices(spark, sf_small, out=f"{scratch}/labels")
    assert {r.description for r in stored.collect()} == {"", None, "Clear Sky"}
