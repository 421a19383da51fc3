"""Row filters used throughout the analysis."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weather stations of the study area whose reports are paired with incidents.
SELECTED_STATIONS = ("KBNA", "KJWN")
# County whose road segments are drawn on the maps.
MAP_COUNTY = "DAVIDSON"


def filter_stations(weather: DataFrame, ids: tuple[str, ...] = SELECTED_STATIONS) -> DataFrame:
    """Reports of the given stations, matched exactly (case-sensitive)."""
    return weather.filter(F.col("station_id").isin(*ids))


def filter_county(roads: DataFrame, county: str = MAP_COUNTY) -> DataFrame:
    """Road segments whose ``County`` equals ``county`` exactly, without trimming."""
    return roads.filter(F.col("County") == F.lit(county))


def valid_readings(traffic: DataFrame) -> DataFrame:
    """Traffic readings with a usable speed: ``speed > 0`` (drops null, 0 and -1)."""
    return traffic.filter(F.col("speed") > 0)


def segment_keyed(traffic: DataFrame) -> DataFrame:
    """Traffic with ``xd_id`` renamed to ``XDSegID``, the incidents' and roads' name for the segment."""
    return traffic.withColumnRenamed("xd_id", "XDSegID")


def parse_day(day: str | dt.date) -> dt.date:
    """A ``yyyy-MM-dd`` string or a date as a date."""
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def around_date(df: DataFrame, day: str | dt.date, days: int = 10, date_col: str = "date") -> DataFrame:
    """Rows whose date lies within ``day ± days``, both ends included.

    The bounds are constants, so the filter reaches partitioned or Parquet scans.
    """
    center = parse_day(day)
    lo, hi = center - dt.timedelta(days=days), center + dt.timedelta(days=days)
    return df.filter(F.col(date_col).between(F.lit(lo), F.lit(hi)))


def filter_condition(df: DataFrame, description: str = "Clear Sky") -> DataFrame:
    """Rows whose weather label equals ``description`` exactly; null never matches."""
    return df.filter(F.col("description") == F.lit(description))
