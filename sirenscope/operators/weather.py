"""Weather reports bucketed by UTC hour, and the incident-weather pairing.

Response analysis pairs every incident with every report of the selected
stations in the same UTC date and hour (no location key), so an incident is
counted once per report. Averages over that pairing are computed here from
per-hour report counts instead of materialising the pairs: each incident row
carries the number of pairs it stands for, and sums are weighted by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenscope.functions.time import hour_index, with_date_hour
from sirenscope.operators.filters import SELECTED_STATIONS, filter_stations

# The twelve weather condition labels, in display order.
WEATHER_LABELS = (
    "Scattered clouds",
    "Few clouds",
    "Broken clouds",
    "Overcast clouds",
    "Light rain",
    "Moderate rain",
    "Heavy rain",
    "Clear Sky",
    "Mix snow/rain",
    "Light snow",
    "Heavy snow",
    "Snow",
)


def selected_weather(weather: DataFrame, stations: tuple[str, ...] = SELECTED_STATIONS) -> DataFrame:
    """Reports of the selected stations with UTC ``date`` and ``hour`` appended."""
    return with_date_hour(filter_stations(weather, stations), "timestamp_utc")


def join_weather(incidents: DataFrame, weather_sel: DataFrame, weather_cols: tuple[str, ...] | None = None) -> DataFrame:
    """Left join of incidents with every selected report of the same UTC date and hour.

    ``weather_sel`` must carry ``date`` and ``hour`` (see ``selected_weather``).
    An incident without a report stays once with null weather columns. Spark
    chooses the join by the reports' size and splits skewed hours adaptively.
    """
    cols = weather_cols or tuple(c for c in weather_sel.columns if c not in ("date", "hour"))
    reports = weather_sel.select("date", "hour", *cols)
    return with_date_hour(incidents).join(reports, ["date", "hour"], "left")


def hourly_reports(weather_sel: DataFrame, by_label: bool = False) -> DataFrame:
    """Report counts per UTC hour (``_hour``), optionally per exact ``description``."""
    keys = [hour_index("timestamp_utc").alias("_hour")]
    if by_label:
        keys.append(F.col("description"))
    return weather_sel.groupBy(*keys).agg(F.count(F.lit(1)).alias("_pairs"))


def with_pair_weights(df: DataFrame, weather_sel: DataFrame, ts: str = "time_utc", by_label: bool = False) -> DataFrame:
    """Attach ``_pairs``: how many report pairs each row forms in the hourly pairing.

    With ``by_label`` a row is repeated once per distinct label reported in its
    hour and ``_pairs`` counts the reports with that label; ``description`` is
    null (one pair) when the hour has no report. The per-hour table is small,
    whatever the number of reports.
    """
    counts = hourly_reports(weather_sel, by_label)
    keyed = df.withColumn("_hour", hour_index(ts))
    joined = keyed.join(counts, "_hour", "left")
    return joined.withColumn("_pairs", F.coalesce(F.col("_pairs"), F.lit(1))).drop("_hour")


def weighted_count(weight: str = "_pairs") -> Column:
    """Number of pairs represented by the grouped rows."""
    return F.sum(F.col(weight))


def weighted_mean(value: str | Column, weight: str = "_pairs") -> Column:
    """Mean of non-null ``value`` over the pairs the rows stand for; null if none."""
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight)
    return F.try_divide(F.sum(v * w), F.sum(F.when(v.isNotNull(), w)))


def weighted_measured(value: str | Column, weight: str = "_pairs") -> Column:
    """Number of pairs with a non-null ``value``."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(v.isNotNull(), F.col(weight))), F.lit(0)).cast("bigint")
