"""Physical plan checks: pushdown, pruning, no Python in the hot path, no nested-loop or cartesian joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from sirenscope.plans import maps, response, traffic


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


JOIN_QUERIES = [
    traffic.traffic_same_hour,
    traffic.traffic_until,
    traffic.traffic_band_join,
    traffic.traffic_first_in_hour,
    traffic.traffic_nearest_reading,
    traffic.traffic_until_counts,
    traffic.congestion_by_weather,
    response.response_by_day,
    response.response_by_weather,
    maps.daily_vertices,
]


@pytest.mark.parametrize("query", JOIN_QUERIES, ids=lambda q: q.__name__)
def test_no_python_and_no_nested_loops(spark, sf_small, query):
    text = plan(query(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_station_filter_and_columns_reach_the_scans(spark, sf_small):
    from sirenscope.operators.weather import hourly_reports
    from sirenscope.plans.common import station_weather

    assert "PushedFilters: [In(station_id, [KBNA,KJWN])]" in plan(hourly_reports(station_weather(spark, sf_small)))
    text = plan(response.response_by_day(spark, sf_small))
    assert "ReadSchema: struct<time_utc:timestamp,XDSegID:bigint,response_time_sec:double>" in text
    # Defining the join runs nothing: both inputs are still to be read.
    assert "weather.parquet" in text


def test_daily_map_scans_only_its_time_range(spark, sf_small):
    from sirenscope.plans.common import station_weather, utc_range, within

    text = plan(maps.map_center_by_date(spark, sf_small, "2021-07-15", 10))
    assert "GreaterThanOrEqual(time_utc,2021-07-05" in text
    assert "LessThan(time_utc,2021-07-26" in text
    weather = plan(within(station_weather(spark, sf_small), "timestamp_utc", *utc_range("2021-07-15", 10)))
    assert "GreaterThanOrEqual(timestamp_utc,2021-07-05" in weather


def test_valid_speed_filter_is_pushed(spark, sf_small):
    assert "GreaterThan(speed,0.0)" in plan(traffic.traffic_band_join(spark, sf_small))


def test_current_incidents_read_only_the_columns_used(spark, sf_small):
    text = plan(response.response_by_hour_of_day(spark, sf_small))
    assert "ReadSchema: struct<incident_id:bigint,time_utc:timestamp,response_time_sec:double,load_time:timestamp>" in text
