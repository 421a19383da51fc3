"""Response-time statistics: per segment and day or weather label, and city-wide views."""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenscope.functions.time import hour_index, utc_date, utc_hour
from sirenscope.operators import response as ops
from sirenscope.operators.effects import label_effects
from sirenscope.operators.ingest import standard_label
from sirenscope.operators.nearest import is_finite
from sirenscope.operators.resampling import difference_intervals
from sirenscope.operators.upkeep import ResponseMeans
from sirenscope.operators.weather import (
    WEATHER_LABELS,
    hourly_reports,
    weighted_count,
    weighted_mean,
    weighted_measured,
    with_pair_weights,
)
from sirenscope.plans.common import current_incidents, station_weather, utc_days, within
from sirenscope.session import fresh_dir, materialize
from sirenscope.sources.tables import load

RESPONSE_COLS = ("incident_id", "time_utc", "XDSegID", "response_time_sec")


def _incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "incidents").select(*RESPONSE_COLS)


def response_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response per segment and UTC day over the incident-weather pairing (weather-weighted)."""
    return ops.response_by_day(_incidents(spark, data_dir), station_weather(spark, data_dir))


def response_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response per segment and exact weather label over the incident-weather pairing."""
    return ops.response_by_weather(_incidents(spark, data_dir), station_weather(spark, data_dir))


def unweighted_response_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean response per segment and UTC day, every incidents row counted once."""
    return ops.unweighted_by_day(_incidents(spark, data_dir))


def response_by_road_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and mean response per road class (FRC 1 = interstate ... 5 = very small road)."""
    current = current_incidents(spark, data_dir, "XDSegID", "response_time_sec")
    return ops.response_by_road_attribute(current, load(spark, data_dir, "roads"), "FRC")


def response_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and mean response per exact County value of the incident's segment."""
    current = current_incidents(spark, data_dir, "XDSegID", "response_time_sec")
    return ops.response_by_road_attribute(current, load(spark, data_dir, "roads"), "County")


def response_percentiles_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of response time per segment."""
    measured = current_incidents(spark, data_dir, "XDSegID", "response_time_sec").where(
        F.col("XDSegID").isNotNull() & F.col("response_time_sec").isNotNull()
    )
    return measured.groupBy("XDSegID").agg(
        F.count(F.lit(1)).alias("n_measured"),
        ops.nearest_rank_quantile("response_time_sec", 0.5).alias("median_sec"),
        ops.nearest_rank_quantile("response_time_sec", 0.9).alias("p90_sec"),
        F.max("response_time_sec").alias("max_sec"),
    )


def response_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents and mean response per UTC hour of day."""
    current = current_incidents(spark, data_dir, "time_utc", "response_time_sec")
    return ops.response_by(current, utc_hour("time_utc").alias("hour"))


def response_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count, measured count and mean response of current incidents."""
    current = current_incidents(spark, data_dir, "time_utc", "response_time_sec")
    return current.groupBy(F.trunc(utc_date("time_utc"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.count("response_time_sec").alias("n_measured"),
        F.avg("response_time_sec").alias("avg_response_time_sec"),
    )


def _label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_pair_weights(_incidents(spark, data_dir), station_weather(spark, data_dir), by_label=True)


def citywide_response_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs, distinct incidents and mean response per exact weather label, city-wide."""
    return _label_pairs(spark, data_dir).groupBy("description").agg(
        weighted_count().cast("bigint").alias("n_pairs"),
        F.count_distinct("incident_id").alias("n_incidents"),
        weighted_mean("response_time_sec").alias("avg_response_time_sec"),
    )


def weather_effect_vs_clear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response per standard label and its difference from the 'Clear Sky' mean."""
    pairs = _label_pairs(spark, data_dir).where(F.col("description").isin(*WEATHER_LABELS))
    per_label = pairs.groupBy("description").agg(
        weighted_count().cast("bigint").alias("n_pairs"),
        weighted_measured("response_time_sec").alias("n_measured"),
        weighted_mean("response_time_sec").alias("avg_response_time_sec"),
    )
    per_label = materialize(per_label)
    clear = per_label.where(F.col("description") == "Clear Sky").select(F.max("avg_response_time_sec")).scalar()
    return per_label.withColumn("diff_vs_clear_sec", F.col("avg_response_time_sec") - clear)


def _ranked(df: DataFrame, k: int, *order) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    ``limit`` after ``orderBy`` runs as a per-partition top-k, so only k rows
    per task reach the final merge; ranking those k rows is then trivial.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_segments_by_incidents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` segments with the most current incidents (ties: smaller XDSegID first)."""
    counts = (
        current_incidents(spark, data_dir, "XDSegID")
        .where(F.col("XDSegID").isNotNull())
        .groupBy("XDSegID")
        .agg(F.count(F.lit(1)).alias("n_incidents"))
    )
    return _ranked(counts, k, F.desc("n_incidents"), F.asc("XDSegID")).select("rank", "XDSegID", "n_incidents")


def slowest_segments(spark: SparkSession, data_dir: str, k: int = 10, min_measured: int = 20) -> DataFrame:
    """The ``k`` segments with the highest mean response among those with ``min_measured`` measured incidents."""
    stats = (
        current_incidents(spark, data_dir, "XDSegID", "response_time_sec")
        .where(F.col("XDSegID").isNotNull())
        .groupBy("XDSegID")
        .agg(F.count("response_time_sec").alias("n_measured"), F.avg("response_time_sec").alias("avg_response_time_sec"))
        .where(F.col("n_measured") >= min_measured)
    )
    ranked = _ranked(stats, k, F.desc("avg_response_time_sec"), F.asc("XDSegID"))
    return ranked.select("rank", "XDSegID", "n_measured", "avg_response_time_sec")


def _trimmed_upper(c: str) -> F.Column:
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def response_by_call_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents, measured count, mean and nearest-rank median response per call type.

    Call types are compared after trimming white space and upper-casing, so
    spelling variants of one kind of call fall together; null is one group.
    """
    current = current_incidents(spark, data_dir, "call_type", "response_time_sec").withColumn(
        "call_type", _trimmed_upper("call_type")
    )
    return current.groupBy("call_type").agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.count("response_time_sec").alias("n_measured"),
        F.avg("response_time_sec").alias("avg_response_time_sec"),
        ops.nearest_rank_quantile("response_time_sec", 0.5).alias("median_sec"),
    )


def response_by_weather_and_road_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response per road class and standard weather label over the incident-weather pairing.

    Current incidents on known segments pair with every KBNA or KJWN report of
    their UTC hour; labels are mapped onto the twelve standard ones (case and
    surrounding space ignored), and hours without a usable label form the null
    group. Incidents are summed per (segment, hour) before meeting the roads
    and the per-hour label counts, so a busy segment or hour arrives as few
    rows. Separating road classes shows whether weather slows responses on
    interstates and small roads alike.
    """
    current = current_incidents(spark, data_dir, "XDSegID", "time_utc", "response_time_sec").where(
        F.col("XDSegID").isNotNull()
    )
    per_hour = current.groupBy("XDSegID", hour_index("time_utc").alias("_hour")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("response_time_sec").alias("_sum"),
        F.count("response_time_sec").alias("_measured"),
    )
    on_roads = per_hour.join(load(spark, data_dir, "roads").select("XDSegID", "FRC"), "XDSegID")
    weather = station_weather(spark, data_dir).withColumn("description", standard_label("description"))
    labels = hourly_reports(weather, by_label=True)
    paired = on_roads.join(labels, "_hour", "left").withColumn("_pairs", F.coalesce("_pairs", F.lit(1)))
    w = F.col("_pairs")
    return paired.groupBy("FRC", "description").agg(
        F.sum(F.col("_n") * w).cast("bigint").alias("n_pairs"),
        F.sum(F.col("_measured") * w).cast("bigint").alias("n_measured"),
        F.try_divide(F.sum(F.col("_sum") * w), F.sum(F.col("_measured") * w)).alias("avg_response_time_sec"),
    )


# Standard labels with precipitation; the other standard labels are dry.
WET_LABELS = ("Light rain", "Moderate rain", "Heavy rain", "Mix snow/rain", "Light snow", "Heavy snow", "Snow")


def segment_weather_sensitivity(spark: SparkSession, data_dir: str, min_measured: int = 5) -> DataFrame:
    """Per segment: mean response under precipitation against dry weather, over the incident-weather pairing.

    Current incidents pair with every KBNA or KJWN report of their UTC hour;
    labels are mapped onto the standard twelve, precipitation labels count as
    wet and the others as dry, and hours without a usable label are left out.
    Segments need ``min_measured`` measured pairs in both groups. Incidents
    are summed per (segment, hour) before the pairing.
    """
    current = current_incidents(spark, data_dir, "XDSegID", "time_utc", "response_time_sec").where(
        F.col("XDSegID").isNotNull()
    )
    per_hour = current.groupBy("XDSegID", hour_index("time_utc").alias("_hour")).agg(
        F.sum("response_time_sec").alias("_sum"), F.count("response_time_sec").alias("_measured")
    )
    weather = station_weather(spark, data_dir).withColumn("description", standard_label("description"))
    labels = hourly_reports(weather.where(F.col("description").isNotNull()), by_label=True)
    paired = per_hour.join(labels, "_hour").withColumn("_wet", F.col("description").isin(*WET_LABELS))
    w = F.col("_pairs")

    def side(wet: bool, name: str) -> list:
        pick = F.col("_wet") == F.lit(wet)
        measured = F.sum(F.when(pick, F.col("_measured") * w))
        return [
            F.coalesce(measured, F.lit(0)).cast("bigint").alias(f"n_{name}"),
            F.try_divide(F.sum(F.when(pick, F.col("_sum") * w)), measured).alias(f"avg_{name}_sec"),
        ]

    per_segment = paired.groupBy("XDSegID").agg(*side(False, "dry"), *side(True, "wet"))
    return per_segment.where((F.col("n_dry") >= min_measured) & (F.col("n_wet") >= min_measured)).withColumn(
        "wet_minus_dry_sec", F.col("avg_wet_sec") - F.col("avg_dry_sec")
    )


def response_by_unit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents, measured count, mean and nearest-rank median response per number of units dispatched.

    Null unit counts form one group. Larger dispatches usually mean more
    serious calls, so this separates call severity from weather and traffic.
    """
    current = current_incidents(spark, data_dir, "unit_count", "response_time_sec")
    return current.groupBy("unit_count").agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.count("response_time_sec").alias("n_measured"),
        F.avg("response_time_sec").alias("avg_response_time_sec"),
        ops.nearest_rank_quantile("response_time_sec", 0.5).alias("median_sec"),
    )


def _labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents with a segment and a response of 0 to 7200 s, once per standard label of their hour.

    ``_pairs`` counts the reports with that label.
    """
    reports = hourly_reports(station_weather(spark, data_dir).filter(F.col("description").isin(*WEATHER_LABELS)), by_label=True)
    incidents = current_incidents(spark, data_dir, "time_utc", "XDSegID", "response_time_sec")
    incidents = incidents.filter("XDSegID is not null and response_time_sec between 0 and 7200")
    return incidents.withColumn("_hour", hour_index("time_utc")).join(reports, "_hour")


def weather_delay_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds that each weather label adds to a clear sky's response, without differences between segments and hours.

    Current incidents with a response of 0 to 7200 s are paired with the reports
    of their hour; the effects of segment, hour of day and label fit all pairs best.
    """
    cells = materialize(
        _labelled_pairs(spark, data_dir).groupBy(F.col("XDSegID").alias("group"), utc_hour("time_utc").alias("hour"), F.col("description").alias("label")).agg(
            F.sum("_pairs").alias("n"), F.sum(F.col("_pairs") * F.col("response_time_sec")).alias("total")
        )
    )
    effects = spark.createDataFrame(list(label_effects(cells, WEATHER_LABELS, "Clear Sky").items()), "label string, extra_sec double")
    counts = cells.groupBy("label").agg(F.sum("n").alias("n_pairs"))
    return counts.join(effects, "label").select(F.col("label").alias("description"), "n_pairs", "extra_sec")


def response_means_upkeep(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Mean response per segment and day, and per segment and weather label, kept up to date load by load.

    The loads are the incident versions of each UTC month of ``load_time``,
    merged one after the other into the means stored under ``out``.
    """
    kept = ResponseMeans.create(spark, out or fresh_dir(spark, "response_means_upkeep"))
    incidents, weather = load(spark, data_dir, "incidents"), materialize(station_weather(spark, data_dir))
    months = sorted(row[0] for row in incidents.select(F.trunc(utc_date("load_time"), "month")).distinct().collect())
    for month in months:
        start, end = utc_days(month, calendar.monthrange(month.year, month.month)[1])
        kept.apply(within(incidents, "load_time", start, end), weather)
    return kept.means()


def slow_areas(spark: SparkSession, data_dir: str, longest_sec: float = 7200.0) -> DataFrame:
    """Where responses are slower (positive ``z_score``) or faster than chance would explain.

    Current incidents with a response time of 0 to ``longest_sec`` are summed per
    cell of a hundredth of a degree. The score compares the mean of a cell and
    the eight around it with the mean of all incidents, in standard deviations that such
    a mean would have if the same response times were dealt out at random.
    """
    incidents = current_incidents(spark, data_dir, "latitude", "longitude", "response_time_sec")
    incidents = incidents.filter(F.col("response_time_sec").between(0, longest_sec) & is_finite(F.col("latitude")) & is_finite(F.col("longitude")))
    cell = lambda degrees: F.floor(F.round(F.col(degrees) * 1_000_000) / 10_000).cast("bigint")
    incidents = materialize(incidents.select(cell("latitude").alias("cell_y"), cell("longitude").alias("cell_x"), F.col("response_time_sec").alias("r")))
    total, mean, deviation = incidents.agg(F.count("r"), F.avg("r"), F.stddev_pop("r")).first()
    cells = incidents.groupBy("cell_y", "cell_x").agg(F.count("r").alias("n"), F.sum("r").alias("total"))
    spread = cells.selectExpr("*", "explode(sequence(-1, 1)) i").selectExpr("*", "explode(sequence(-1, 1)) j")
    around = spread.groupBy((F.col("cell_y") + F.col("i")).alias("cell_y"), (F.col("cell_x") + F.col("j")).alias("cell_x")).agg(
        F.max(F.when((F.col("i") == 0) & (F.col("j") == 0), F.col("n"))).alias("n_incidents"),
        F.sum("n").alias("n_around"),
        (F.sum("total") / F.sum("n")).alias("avg_around_sec"),
    )
    w = F.col("n_around").cast("double")
    chance = F.lit(deviation) * F.sqrt(F.try_divide(total * w - w * w, F.lit(total - 1)))
    return around.filter("n_incidents is not null").withColumn("z_score", F.try_divide(w * (F.col("avg_around_sec") - F.lit(mean)), chance))


def weather_effect_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How certain each label's extra response time over a clear sky is: the difference and a 95 per cent interval.

    The interval holds the difference in 95 of 100 cases when incidents are drawn
    anew, with replacement, each with all reports of its hour.
    """
    labels = F.sort_array(F.collect_list(F.struct(F.col("description").alias("label"), F.col("_pairs").alias("n"))))
    incidents = _labelled_pairs(spark, data_dir).groupBy("incident_id", F.col("response_time_sec").alias("measure")).agg(labels.alias("labels"))
    return difference_intervals(incidents, "Clear Sky").withColumnRenamed("label", "description")
