"""Shared plumbing of the named queries: input loading and table output."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenscope.operators.filters import parse_day
from sirenscope.operators.versions import latest_versions
from sirenscope.operators.weather import selected_weather
from sirenscope.sources.tables import load

UTC = dt.timezone.utc


def current_incidents(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """The current incidents table: the latest loaded version of each incident.

    With ``cols``, only incident_id, load_time and those columns are read and
    carried through the version pick (the pick's struct hides columns from
    Catalyst's pruning, so callers name what they use).
    """
    incidents = load(spark, data_dir, "incidents")
    if cols:
        keep = ["incident_id", "load_time", *[c for c in cols if c not in ("incident_id", "load_time")]]
        incidents = incidents.select(*keep)
    return latest_versions(incidents)


def station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of the two selected stations with UTC date and hour."""
    return selected_weather(load(spark, data_dir, "weather"))


def utc_days(first: str | dt.date, days: int) -> tuple[dt.datetime, dt.datetime]:
    """Instants bounding ``days`` whole UTC dates from ``first`` on: [first midnight, midnight after the last day)."""
    start = dt.datetime.combine(parse_day(first), dt.time(), tzinfo=UTC)
    return start, start + dt.timedelta(days=days)


def utc_range(day: str | dt.date, days: int) -> tuple[dt.datetime, dt.datetime]:
    """Instants bounding the UTC dates ``day ± days``: [first midnight, midnight after the last day)."""
    return utc_days(parse_day(day) - dt.timedelta(days=days), 2 * days + 1)


def within(df: DataFrame, ts: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with ``start <= ts < end``; constant bounds reach the Parquet scan as pushed filters."""
    return df.filter((F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end)))


def save(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet to the new folder ``path``, optionally partitioned.

    An existing ``path`` is an error, never overwritten.

    Partitioned output is rebalanced on the partition columns first, so each
    partition value gets few, evenly sized files and a hot value is split
    across tasks by adaptive execution.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def save_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored table with ``df``'s schema and column order."""
    save(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


__all__ = ["UTC", "current_incidents", "save", "save_and_read", "station_weather", "utc_days", "utc_range", "within"]
