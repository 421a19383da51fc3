"""Traffic readings: validity, hourly summaries and the incident-traffic joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenscope.functions.time import SECONDS_PER_HOUR, hour_index, utc_date, utc_hour, utc_weekday
from sirenscope.operators import lookup, network, shifts, traffic as ops
from sirenscope.operators.filters import valid_readings
from sirenscope.operators.weather import hourly_reports
from sirenscope.plans.common import current_incidents, save_and_read, station_weather, utc_days
from sirenscope.functions.scaling import congestion_band
from sirenscope.session import fresh_dir, materialize
from sirenscope.sources.tables import load

PAIR_COLS = ("incident_id", "time_utc", "XDSegID", "response_time_sec", "measurement_tstamp", "speed", "congestion")
DELTA_COLS = (
    "incident_id", "time_utc", "XDSegID", "response_time_sec", "measurement_tstamp", "delta_sec", "speed", "congestion",
)


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings, narrowed to the columns the joins carry."""
    return valid_readings(load(spark, data_dir, "traffic")).select("xd_id", *ops.READING_COLS)


def _incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "incidents").select(*ops.INCIDENT_COLS)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_incidents(spark, data_dir, *ops.INCIDENT_COLS).select(*ops.INCIDENT_COLS)


def valid_traffic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic rows with speed above 0, all columns unchanged."""
    return valid_readings(load(spark, data_dir, "traffic"))


def traffic_same_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incidents row with every valid reading of its segment in the same UTC date and hour."""
    return ops.join_same_hour(_incidents(spark, data_dir), _readings(spark, data_dir)).select(*PAIR_COLS)


def incident_traffic_same_hour(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the same-hour enriched incidents table and return it as stored."""
    return save_and_read(spark, traffic_same_hour(spark, data_dir), out or fresh_dir(spark, "incident_traffic_same_hour"))


def traffic_until(spark: SparkSession, data_dir: str, after_sec: int = 300) -> DataFrame:
    """Every incidents row with every valid reading of its segment up to ``after_sec`` later, no lower bound."""
    return ops.join_until(_incidents(spark, data_dir), _readings(spark, data_dir), after_sec).select(*DELTA_COLS)


def incident_traffic_until(spark: SparkSession, data_dir: str, out: str | None = None, after_sec: int = 300) -> DataFrame:
    """Write the unbounded-history traffic pairing and return it as stored."""
    return save_and_read(spark, traffic_until(spark, data_dir, after_sec), out or fresh_dir(spark, "incident_traffic_until"))


def traffic_band_join(spark: SparkSession, data_dir: str, before_sec: int = 300, after_sec: int = 300) -> DataFrame:
    """Every incidents row with every valid reading of its segment within the time band."""
    pairs = ops.band_join(_incidents(spark, data_dir), _readings(spark, data_dir), before_sec, after_sec)
    return pairs.select(*DELTA_COLS)


def traffic_first_in_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current incident with the earliest valid reading of its segment and UTC hour."""
    return ops.first_in_hour(_current(spark, data_dir), _readings(spark, data_dir)).select(*PAIR_COLS)


def traffic_nearest_reading(spark: SparkSession, data_dir: str, tolerance_sec: int = 300) -> DataFrame:
    """Each current incident with the valid reading of its segment closest in time, within tolerance."""
    nearest = ops.nearest_reading(_current(spark, data_dir), _readings(spark, data_dir), tolerance_sec)
    return nearest.select(*DELTA_COLS)


def traffic_until_counts(spark: SparkSession, data_dir: str, after_sec: int = 300) -> DataFrame:
    """Per current incident, how many valid readings of its segment fall up to ``after_sec`` after it."""
    current = _current(spark, data_dir).select("incident_id", "XDSegID", "time_utc")
    counts = ops.count_until(current, _readings(spark, data_dir), after_sec)
    return counts.select("incident_id", "XDSegID", "n_readings", "last_tstamp")


def traffic_at_incident_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: incidents matched to a nearest reading, their mean speed, congestion and response."""
    return traffic_nearest_reading(spark, data_dir).groupBy("XDSegID").agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.avg("speed").alias("avg_speed"),
        F.avg("congestion").alias("avg_congestion"),
        F.avg("response_time_sec").alias("avg_response_time_sec"),
    )


def response_by_congestion_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response of incidents grouped by the tenth of congestion measured nearest to them."""
    return traffic_nearest_reading(spark, data_dir).groupBy(congestion_band("congestion").alias("band")).agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.count("response_time_sec").alias("n_measured"),
        F.avg("response_time_sec").alias("avg_response_time_sec"),
    )


def _hour_columns(hour: str = "_hour") -> list:
    start = F.timestamp_seconds(F.col(hour) * SECONDS_PER_HOUR)
    return [utc_date(start).alias("date"), utc_hour(start).alias("hour")]


def congestion_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide mean congestion and row count per UTC date and hour, over all rows."""
    traffic = load(spark, data_dir, "traffic")
    hourly = traffic.groupBy(hour_index("measurement_tstamp").alias("_hour")).agg(
        F.avg("congestion").alias("avg_congestion"), F.count(F.lit(1)).alias("n_rows")
    )
    return hourly.select(*_hour_columns(), "avg_congestion", "n_rows")


def traffic_segment_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment, UTC date and hour: count, mean, min and max valid speed and mean congestion."""
    hourly = valid_readings(load(spark, data_dir, "traffic")).groupBy(
        "xd_id", hour_index("measurement_tstamp").alias("_hour")
    ).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("speed").alias("avg_speed"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
        F.avg("congestion").alias("avg_congestion"),
    )
    return hourly.select("xd_id", *_hour_columns(), "n_readings", "avg_speed", "min_speed", "max_speed", "avg_congestion")


def segment_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly profile: valid readings and mean speed per segment, UTC weekday (1 = Monday) and hour."""
    valid = valid_readings(load(spark, data_dir, "traffic"))
    return valid.groupBy(
        "xd_id", utc_weekday("measurement_tstamp").alias("weekday"), utc_hour("measurement_tstamp").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n_readings"), F.avg("speed").alias("avg_speed"))


def congestion_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean congestion and speed per exact weather label, pairing valid readings with same-hour reports.

    Readings are first summed per UTC hour (a map-side combined aggregation
    over the largest table), so the weather pairing joins one row per hour.
    """
    valid = valid_readings(load(spark, data_dir, "traffic"))
    per_hour = valid.groupBy(hour_index("measurement_tstamp").alias("_hour")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("speed").alias("_speed"),
        F.sum("congestion").alias("_cong"),
        F.count("congestion").alias("_ncong"),
    )
    labels = hourly_reports(station_weather(spark, data_dir), by_label=True)
    paired = per_hour.join(labels, "_hour", "left").withColumn("_pairs", F.coalesce("_pairs", F.lit(1)))
    w = F.col("_pairs")
    return paired.groupBy("description").agg(
        F.sum(F.col("_n") * w).cast("bigint").alias("n_pairs"),
        F.try_divide(F.sum(F.col("_cong") * w), F.sum(F.col("_ncong") * w)).alias("avg_congestion"),
        F.try_divide(F.sum(F.col("_speed") * w), F.sum(F.col("_n") * w)).alias("avg_speed"),
    )


def traffic_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic size before any grouping: rows, valid readings, segments and time span."""
    traffic = load(spark, data_dir, "traffic")
    return traffic.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("speed") > 0, 1)).alias("n_valid"),
        F.count_distinct("xd_id").alias("n_segments"),
        F.min("measurement_tstamp").alias("first_tstamp"),
        F.max("measurement_tstamp").alias("last_tstamp"),
    )


def congestion_response_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per road class: Pearson correlation of nearest-reading congestion with response time.

    Uses the incidents matched in ``traffic_nearest_reading`` on known
    segments with both values present; n_pairs counts them. A positive value
    means responses are slower where traffic was more congested at the time.
    """
    nearest = traffic_nearest_reading(spark, data_dir).where(
        F.col("congestion").isNotNull() & F.col("response_time_sec").isNotNull()
    )
    roads = load(spark, data_dir, "roads").select("XDSegID", "FRC")
    return nearest.join(roads, "XDSegID").groupBy("FRC").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.corr("congestion", "response_time_sec").alias("corr_congestion_response"),
        F.avg("congestion").alias("avg_congestion"),
        F.avg("response_time_sec").alias("avg_response_time_sec"),
    )


def incident_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed ratio and congestion around incidents in five-minute steps, from an hour before to an hour after.

    A reading counts for every current incident of its segment that it is near to.
    """
    readings = valid_readings(load(spark, data_dir, "traffic"))
    readings = readings.select("xd_id", "measurement_tstamp", "speed", "reference_speed", "congestion")
    incidents = _current(spark, data_dir).select("incident_id", "XDSegID", "time_utc")
    pairs = ops.band_join(incidents, readings, SECONDS_PER_HOUR, SECONDS_PER_HOUR - 1)
    ratio = F.when(F.col("reference_speed") > 0, F.col("speed") / F.col("reference_speed"))
    return pairs.groupBy((F.floor(F.col("delta_sec") / 300) * 5).cast("int").alias("minutes")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("incident_id").alias("n_incidents"),
        F.avg(ratio).alias("avg_speed_ratio"),
        F.avg("congestion").alias("avg_congestion"),
    )


def response_vs_speed_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response per segment, split by whether the nearest reading is below the reference speed."""
    readings = valid_readings(load(spark, data_dir, "traffic")).select("xd_id", *ops.READING_COLS, "reference_speed")
    nearest = ops.nearest_reading(_current(spark, data_dir), readings, more=("reference_speed",))
    return nearest.groupBy("XDSegID", (F.col("speed") < F.col("reference_speed")).alias("below_reference")).agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.count("response_time_sec").alias("n_measured"),
        F.avg("response_time_sec").alias("avg_response_time_sec"),
    )


def incident_analysis_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store, by day, each current incident with its road, its hour's weather and its nearest reading.

    Reports are summed up per hour and readings picked per incident first, so no join multiplies an incident.
    """
    current = materialize(_current(spark, data_dir))
    nearest = ops.nearest_reading(current, _readings(spark, data_dir)).select("incident_id", "delta_sec", *ops.READING_COLS)
    reports = station_weather(spark, data_dir).groupBy(hour_index("timestamp_utc").alias("_hour")).agg(
        F.count(F.lit(1)).alias("_reports"), F.array_sort(F.collect_set("description")).alias("_labels")
    )
    roads = load(spark, data_dir, "roads").select("XDSegID", "County", "FRC")
    joined = (
        current.withColumn("_hour", hour_index("time_utc"))
        .join(reports, "_hour", "left")
        .join(roads, "XDSegID", "left")
        .join(nearest, "incident_id", "left")
    )
    table = joined.select(
        "incident_id", "time_utc", utc_date("time_utc").alias("date"), "XDSegID", "response_time_sec", "County", "FRC",
        F.coalesce("_reports", F.lit(0)).cast("bigint").alias("n_reports"),
        F.coalesce("_labels", F.array().cast("array<string>")).alias("descriptions"),
        "measurement_tstamp", "delta_sec", "speed", "congestion",
    )
    return save_and_read(spark, table, out or fresh_dir(spark, "incident_analysis_table"), partition_by=("date",))


def traffic_last_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current incident with the traffic situation known when the call came in.

    That is the last valid reading of its segment up to the call, however old;
    incidents without an earlier reading are left out.
    """
    return ops.last_before(_current(spark, data_dir), _readings(spark, data_dir)).select(
        "incident_id", "time_utc", "XDSegID", "response_time_sec", "measurement_tstamp", "age_sec", "speed", "congestion"
    )


def traffic_lookup_store(
    spark: SparkSession,
    data_dir: str,
    segment: int = 402118450,
    first_day: str = "2021-07-12",
    days: int = 7,
    out: str | None = None,
) -> DataFrame:
    """Store all traffic rows for lookups, then look up a segment, a period of whole UTC days, and both together.

    ``request`` names the lookup that a row answers. All three read the stored
    table only, and in it only the files that can hold their rows.
    """
    store = lookup.LookupStore(spark, out or fresh_dir(spark, "traffic_lookup_store"), "xd_id", "measurement_tstamp")
    store.write(load(spark, data_dir, "traffic"))
    start, end = utc_days(first_day, days)
    answers = {"segment": store.find(segment), "period": store.find(None, start, end), "both": store.find(segment, start, end)}
    found = [rows.select(F.lit(request).alias("request"), "*") for request, rows in answers.items()]
    return found[0].unionByName(found[1]).unionByName(found[2])


def congestion_spread(
    spark: SparkSession, data_dir: str, join_m: float = 25.0, max_hops: int = 2, out: str | None = None
) -> DataFrame:
    """Congestion around incidents in five-minute steps, on their own roads and on those up to ``max_hops`` meetings away.

    From an hour before to an hour after; a reading counts for every current
    incident near it. The table of meeting roads is stored under ``out``.
    """
    meetings = network.meeting_roads(load(spark, data_dir, "roads"), join_m)
    meetings = save_and_read(spark, meetings, out or fresh_dir(spark, "meeting_roads"))
    incidents = materialize(current_incidents(spark, data_dir, "XDSegID", "time_utc").select("incident_id", F.col("XDSegID").alias("start"), "time_utc"))
    reached = network.within_hops(incidents.select(F.col("start").alias("XDSegID")), meetings, max_hops)
    readings = _readings(spark, data_dir).select("xd_id", "measurement_tstamp", "congestion")
    pairs = ops.band_join(incidents.join(reached, "start"), readings, SECONDS_PER_HOUR, SECONDS_PER_HOUR - 1)
    # One row per incident first, so that counting incidents needs no second pass over the pairs.
    minutes = (F.floor(F.col("delta_sec") / 300) * 5).cast("int").alias("minutes")
    by_incident = pairs.groupBy("hops", minutes, "incident_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("congestion").alias("total"), F.count("congestion").alias("measured")
    )
    return by_incident.groupBy("hops", "minutes").agg(
        F.sum("n").alias("n_readings"),
        F.count(F.lit(1)).alias("n_incidents"),
        F.try_divide(F.sum("total"), F.sum("measured")).alias("avg_congestion"),
    )


def segment_congestion_shifts(spark: SparkSession, data_dir: str, min_days: int = 7) -> DataFrame:
    """Segments whose congestion changed lastingly, with the first day of the change.

    Each day is compared with what is usual for the segment at that weekday and
    hour, so that quiet nights and busy Fridays are no change. Both sides of a
    change last at least ``min_days`` days with readings.
    """
    readings = load(spark, data_dir, "traffic").select("xd_id", "measurement_tstamp", "congestion")
    return shifts.lasting_shifts(shifts.daily_levels(readings, "xd_id", "measurement_tstamp", "congestion"), "xd_id", min_days)
