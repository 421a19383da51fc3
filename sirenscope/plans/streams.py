"""Streaming queries run over a tables folder: each streams its input to completion and returns the result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sirenscope.plans.common import station_weather
from sirenscope.session import fresh_dir
from sirenscope.sources.tables import INCIDENTS, TRAFFIC, table_path
from sirenscope.streaming import jobs


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Stream table ``name`` of a tables folder, stored either as one file or as a folder of files.

    Spark's own listing tells the two apart: a single ``<name>.parquet`` file
    is streamed from its folder with a file-name filter, a folder directly.
    """
    path = table_path(data_dir, name)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return jobs.read_stream(spark, data_dir, schema, glob=f"{name}.parquet")
    return jobs.read_stream(spark, path, schema)


def _incident_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "incidents", INCIDENTS)


def _traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "traffic", TRAFFIC)


def stream_incident_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents enriched as they arrive with the selected stations' reports of the same UTC hour."""
    run = fresh_dir(spark, "stream_incident_weather")
    jobs.enrich_with_weather(_incident_stream(spark, data_dir), station_weather(spark, data_dir), f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table")


def stream_response_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily mean response per segment over the incident stream, late rows included."""
    run = fresh_dir(spark, "stream_response_by_day")
    jobs.running_daily_response(_incident_stream(spark, data_dir), f"{run}/partials", f"{run}/checkpoint")
    return jobs.daily_response_table(spark, f"{run}/partials")


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-minute valid-speed summaries per segment maintained over the traffic stream."""
    run = fresh_dir(spark, "stream_traffic_windows")
    jobs.running_speed_windows(_traffic_stream(spark, data_dir), f"{run}/partials", f"{run}/checkpoint")
    return jobs.speed_window_table(spark, f"{run}/partials")


def stream_incident_traffic_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest valid reading within 300 s per incident version, both inputs arriving as streams."""
    run = fresh_dir(spark, "stream_incident_traffic_nearest")
    jobs.match_nearby_readings(
        _incident_stream(spark, data_dir), _traffic_stream(spark, data_dir), f"{run}/pairs", f"{run}/checkpoint"
    )
    return jobs.nearest_match_table(spark, f"{run}/pairs")


def stream_incident_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incident version passed on once as the incident stream arrives."""
    run = fresh_dir(spark, "stream_incident_dedup")
    jobs.deduplicate_versions(_incident_stream(spark, data_dir), f"{run}/table", f"{run}/checkpoint")
    return spark.read.schema(INCIDENTS).parquet(f"{run}/table")
