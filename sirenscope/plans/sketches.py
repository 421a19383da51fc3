"""Approximate statistics cheap enough for the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenscope.functions.time import utc_date, utc_hour
from sirenscope.operators.filters import valid_readings
from sirenscope.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from sirenscope.plans.common import current_incidents
from sirenscope.sources.tables import load


def approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of response time per segment, exact counts."""
    measured = current_incidents(spark, data_dir, "XDSegID", "response_time_sec").where(
        F.col("XDSegID").isNotNull() & F.col("response_time_sec").isNotNull()
    )
    q = approx_quantiles("response_time_sec", [0.5, 0.9])
    return measured.groupBy("XDSegID").agg(F.count(F.lit(1)).alias("n_measured"), q.alias("_q")).select(
        "XDSegID", "n_measured", F.col("_q")[0].alias("median_sec"), F.col("_q")[1].alias("p90_sec")
    )


def approx_distinct_segments_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct segments per UTC day of all incidents rows."""
    incidents = load(spark, data_dir, "incidents")
    return incidents.groupBy(utc_date("time_utc").alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"), approx_distinct("XDSegID").alias("n_segments")
    )


def approx_speed_quantiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate median and 95th percentile of valid speed per UTC hour of day."""
    valid = valid_readings(load(spark, data_dir, "traffic"))
    q = approx_quantiles("speed", [0.5, 0.95])
    return valid.groupBy(utc_hour("measurement_tstamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_readings"), q.alias("_q")
    ).select("hour", "n_readings", F.col("_q")[0].alias("median_speed"), F.col("_q")[1].alias("p95_speed"))


def approx_heavy_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments with at least 1% of all traffic rows and their row counts, in one pass."""
    return heavy_hitters(load(spark, data_dir, "traffic"), "xd_id", support=0.01)
