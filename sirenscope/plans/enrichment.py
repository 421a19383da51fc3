"""Incidents and weather reports with their UTC buckets, and the incident-weather pairing."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenscope.functions.time import hour_index, with_date_hour
from sirenscope.operators.filters import filter_stations
from sirenscope.operators.nearest import great_circle_km
from sirenscope.operators.weather import hourly_reports, join_weather, weighted_count, weighted_mean
from sirenscope.plans.common import current_incidents, save_and_read, station_weather
from sirenscope.session import fresh_dir
from sirenscope.sources.tables import STATIONS, load, read_table, table_path

# Stations near the city; the first two serve the weather pairing.
LOCAL_STATIONS = ("KBNA", "KJWN", "723271-99999")

WEATHER_JOIN_COLS = (
    "incident_id", "time_utc", "XDSegID", "response_time_sec", "date", "hour", "station_id", "timestamp_utc", "description",
)


def incident_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incidents row with its UTC ``date`` and ``hour``, the buckets of all time joins."""
    return with_date_hour(load(spark, data_dir, "incidents"))


def selected_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of stations KBNA and KJWN, all columns, with UTC ``date`` and ``hour``."""
    return station_weather(spark, data_dir)


def incident_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incidents row paired with every selected report of the same UTC date and hour.

    Rows without a report stay once with null weather; repeats give repeated pairs.
    """
    incidents = load(spark, data_dir, "incidents").select("incident_id", "time_utc", "XDSegID", "response_time_sec")
    joined = join_weather(incidents, station_weather(spark, data_dir), ("station_id", "timestamp_utc", "description"))
    return joined.select(*WEATHER_JOIN_COLS)


def incident_weather_join(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the enriched incidents table and return it as stored."""
    return save_and_read(spark, incident_weather(spark, data_dir), out or fresh_dir(spark, "incident_weather_join"))


def incidents_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents with no selected report in their UTC hour (they carry null weather)."""
    reported = station_weather(spark, data_dir).select(hour_index("timestamp_utc").alias("_hour")).distinct()
    current = with_date_hour(current_incidents(spark, data_dir, "time_utc").select("incident_id", "time_utc"))
    missing = current.withColumn("_hour", hour_index("time_utc")).join(reported, "_hour", "left_anti")
    return missing.select("incident_id", "time_utc", "date", "hour")


def weather_previous_hour_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response per exact label, with the previous hour's reports where an incident's own hour has none."""
    counts = hourly_reports(station_weather(spark, data_dir), by_label=True).withColumn("_filled", F.lit(0))
    later = counts.withColumns({"_hour": F.col("_hour") + 1, "_filled": F.lit(1)})
    reports = counts.unionByName(later.join(counts.select("_hour").distinct(), "_hour", "left_anti"))
    incidents = load(spark, data_dir, "incidents").select("incident_id", "response_time_sec", hour_index("time_utc").alias("_hour"))
    paired = incidents.join(reports, "_hour", "left").withColumn("_pairs", F.coalesce("_pairs", F.lit(1)))
    return paired.groupBy("description").agg(
        weighted_count().alias("n_pairs"),
        F.sum(F.col("_pairs") * F.coalesce("_filled", F.lit(0))).alias("n_filled"),
        F.count_distinct("incident_id").alias("n_incidents"),
        weighted_mean("response_time_sec").alias("avg_response_time_sec"),
    )


def incident_nearest_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incidents row with all reports of the nearest station that reported in its UTC hour.

    Of equally near stations the one with the smaller id serves. Incidents
    without coordinates or reports stay once with null weather. Each hour carries
    the list of its stations, so incidents meet the reports of one station only.
    """
    stations = read_table(spark, table_path(data_dir, "stations"), schema=STATIONS)
    stations = stations.filter("latitude is not null and longitude is not null").select("station_id", "latitude", "longitude")
    reports = load(spark, data_dir, "weather").select("station_id", "timestamp_utc", "description", hour_index("timestamp_utc").alias("_hour"))
    reports = reports.join(stations, "station_id", "left_semi")
    reporting = reports.select("_hour", "station_id").distinct().join(stations, "station_id")
    reporting = reporting.groupBy("_hour").agg(F.collect_set(F.struct("station_id", "latitude", "longitude")).alias("_stations"))
    incidents = load(spark, data_dir, "incidents").select(
        "incident_id", "time_utc", "XDSegID", "response_time_sec", "latitude", "longitude", hour_index("time_utc").alias("_hour")
    )
    lat, lon = F.col("latitude"), F.col("longitude")
    distances = F.transform(
        "_stations", lambda s: F.struct(great_circle_km(lat, lon, s["latitude"], s["longitude"]).alias("km"), s["station_id"].alias("id"))
    )
    nearest = F.when(lat.isNotNull() & lon.isNotNull(), F.array_min(distances))
    placed = incidents.join(reporting, "_hour", "left").withColumn("_nearest", nearest)
    placed = placed.withColumns({"station_id": F.col("_nearest.id"), "distance_km": F.col("_nearest.km")})
    return placed.join(reports, ["_hour", "station_id"], "left").select(
        "incident_id", "time_utc", "XDSegID", "response_time_sec", "station_id", "distance_km", "timestamp_utc", "description"
    )


def weather_station_choices(spark: SparkSession, data_dir: str, stations: tuple[str, ...] = LOCAL_STATIONS) -> DataFrame:
    """For every choice among ``stations``: incidents it gives weather to, and those with disagreeing labels.

    Labels are compared without case and surrounding white space. Reports and
    incidents are both reduced to hours before they meet.
    """
    names = sorted(set(stations))
    choices = [list(c) for n in range(1, len(names) + 1) for c in combinations(names, n)]
    choices = spark.createDataFrame([("+".join(c), c) for c in choices], "choice string, station_ids array<string>")
    label = F.lower(F.regexp_replace("description", r"^\s+|\s+$", ""))
    reports = filter_stations(load(spark, data_dir, "weather"), tuple(names))
    reports = reports.select("station_id", hour_index("timestamp_utc").alias("_hour"), label.alias("_label")).distinct()
    members = choices.select("choice", F.explode("station_ids").alias("station_id"))
    hours = reports.join(members, "station_id").groupBy("choice", "_hour").agg(F.count_distinct("_label").alias("_labels"))
    incidents = current_incidents(spark, data_dir, "time_utc").groupBy(hour_index("time_utc").alias("_hour")).count()
    covered = hours.join(incidents, "_hour").groupBy("choice").agg(
        F.sum("count").alias("_covered"), F.sum(F.when(F.col("_labels") > 1, F.col("count"))).alias("_conflicting")
    )
    return choices.join(covered, "choice", "left").select(
        "choice",
        F.coalesce("_covered", F.lit(0)).cast("bigint").alias("n_covered"),
        F.coalesce("_conflicting", F.lit(0)).cast("bigint").alias("n_conflicting"),
    )


__all__ = [
    "incident_nearest_station_weather",
    "incident_time_buckets",
    "incident_weather",
    "incident_weather_join",
    "incidents_without_weather",
    "selected_station_weather",
    "weather_previous_hour_fill",
    "weather_station_choices",
]
