"""Response-time statistics per road segment, day, weather label and more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenscope.functions.time import utc_date
from sirenscope.operators.weather import weighted_mean, with_pair_weights


def mean_response(value: str = "response_time_sec") -> F.Column:
    """Mean of non-null response times, null when none."""
    return F.avg(value).alias("avg_response_time_sec")


def response_by_day(incidents: DataFrame, weather_sel: DataFrame) -> DataFrame:
    """Mean response per (XDSegID, UTC date) over the incident-weather pairing.

    Each incident counts once per selected report of its hour (once if none),
    exactly as averaging the paired rows would, without materialising them.
    """
    weighted = with_pair_weights(incidents.select("XDSegID", "time_utc", "response_time_sec"), weather_sel)
    return weighted.groupBy("XDSegID", utc_date("time_utc").alias("date")).agg(
        weighted_mean("response_time_sec").alias("avg_response_time_sec")
    )


def response_by_weather(incidents: DataFrame, weather_sel: DataFrame) -> DataFrame:
    """Mean response per (XDSegID, exact description) over the incident-weather pairing.

    Hours without a report form the null-description group together with
    reports that carry no description.
    """
    weighted = with_pair_weights(
        incidents.select("XDSegID", "time_utc", "response_time_sec"), weather_sel, by_label=True
    )
    return weighted.groupBy("XDSegID", "description").agg(
        weighted_mean("response_time_sec").alias("avg_response_time_sec")
    )


def unweighted_by_day(incidents: DataFrame) -> DataFrame:
    """Rows and mean response per (XDSegID, UTC date), each incidents row counted once."""
    return incidents.groupBy("XDSegID", utc_date("time_utc").alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"), mean_response()
    )


def response_by(current: DataFrame, *keys) -> DataFrame:
    """Incident count and mean response per key over current incidents."""
    return current.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_incidents"), mean_response())


def response_by_road_attribute(current: DataFrame, roads: DataFrame, attribute: str) -> DataFrame:
    """Incident count and mean response per value of a roads column, over incidents on known segments.

    Incidents are first summed per segment (combined map-side), so however
    many incidents one segment holds it reaches the roads join as one row.
    """
    per_segment = current.where(F.col("XDSegID").isNotNull()).groupBy("XDSegID").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("response_time_sec").alias("_sum"),
        F.count("response_time_sec").alias("_measured"),
    )
    joined = per_segment.join(roads.select("XDSegID", attribute), "XDSegID")
    return joined.groupBy(attribute).agg(
        F.sum("_n").alias("n_incidents"),
        F.try_divide(F.sum("_sum"), F.sum("_measured")).alias("avg_response_time_sec"),
    )


def nearest_rank_quantile(value: str, p: float) -> F.Column:
    """Smallest value with at least ``p`` of the group at or below it (nearest rank).

    Spark's ``percentile_disc`` keeps a per-group value-to-count map that is
    combined map-side, so memory follows distinct values, not rows.
    """
    return F.expr(f"percentile_disc({p!r}) WITHIN GROUP (ORDER BY {value})")
