"""Ingest jobs: validate raw tables, quarantine unusable rows and store the rest by UTC day.

Each job writes two tables under its output folder: ``accepted`` (partitioned
by ``date`` so later queries prune whole days) and ``quarantine`` (rejected
rows with their reason). The returned DataFrame reads the stored accepted table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenscope.functions.time import utc_date, with_date_hour
from sirenscope.operators.ingest import incident_rejection, reading_rejection, road_rejection, rows_once, split_rows, standard_label
from sirenscope.plans.common import save, save_and_read
from sirenscope.session import fresh_dir
from sirenscope.sources.geojson import read_geojson
from sirenscope.sources.tables import load


def _store(spark: SparkSession, accepted: DataFrame, rejected: DataFrame, out: str) -> DataFrame:
    save(rejected, f"{out}/quarantine")
    return save_and_read(spark, accepted, f"{out}/accepted", partition_by=("date",))


def incident_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Keep incidents with a segment and a non-negative response, one row per version, by day.

    Rejected rows carry null_segment, null_response or negative_response.
    Rows equal in (incident_id, load_time) are copies, so versions dedupe on that key.
    """
    accepted, rejected = split_rows(load(spark, data_dir, "incidents"), incident_rejection())
    accepted = accepted.dropDuplicates(["incident_id", "load_time"]).withColumn("date", utc_date("time_utc"))
    return _store(spark, accepted, rejected, out or fresh_dir(spark, "incident_ingest"))


def traffic_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Keep readings with speed above 0, exact repeats once, by day; invalid speeds go to quarantine."""
    accepted, rejected = split_rows(load(spark, data_dir, "traffic"), reading_rejection())
    accepted = rows_once(accepted, "xd_id", "measurement_tstamp").withColumn("date", utc_date("measurement_tstamp"))
    return _store(spark, accepted, rejected, out or fresh_dir(spark, "traffic_ingest"))


def weather_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Map descriptions onto the twelve standard labels; keep matches once, by day, quarantine the rest."""
    weather = load(spark, data_dir, "weather")
    label = standard_label("description")
    accepted, rejected = split_rows(weather.withColumn("_label", label), F.when(F.col("_label").isNull(), "unknown_label"))
    accepted = accepted.withColumn("description", F.col("_label")).drop("_label")
    accepted = with_date_hour(rows_once(accepted, "station_id", "timestamp_utc"), "timestamp_utc")
    return _store(spark, accepted, rejected.drop("_label"), out or fresh_dir(spark, "weather_ingest"))


def road_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keep the roads of a folder of GeoJSON files, of either layout, whose line has a vertex.

    Rejected roads carry null_geometry or no_vertex. Roads are few next to
    incidents, so the accepted table is not partitioned.
    """
    out = out or fresh_dir(spark, "road_ingest")
    accepted, rejected = split_rows(read_geojson(spark, folder, layout="any"), road_rejection())
    save(rejected, f"{out}/quarantine")
    return save_and_read(spark, accepted, f"{out}/accepted")
