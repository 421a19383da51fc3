"""Lasting changes in a daily level, found by the split that explains it best."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenscope.functions.time import utc_date, utc_hour, utc_weekday
from sirenscope.operators.response import nearest_rank_quantile
from sirenscope.session import ship_package

# Levels are compared in whole millionths.
UNITS = 1_000_000


def daily_levels(readings: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Per ``key`` and UTC date, the median difference (``level``) from what is usual for the weekday and hour.

    Usual is the key's median over the same weekday and hour of all weeks. Levels are
    rounded to millionths. Medians are the lower one of two middle values.
    """
    at = [F.col(key), utc_weekday(time).alias("_weekday"), utc_hour(time).alias("_hour")]
    known = readings.filter(F.col(value).isNotNull()).select(*at, utc_date(time).alias("date"), F.col(value).alias("_value"))
    usual = known.groupBy(key, "_weekday", "_hour").agg(nearest_rank_quantile("_value", 0.5).alias("_usual"))
    apart = known.join(usual, [key, "_weekday", "_hour"]).withColumn("_apart", F.col("_value") - F.col("_usual"))
    return apart.groupBy(key, "date").agg(F.round(nearest_rank_quantile("_apart", 0.5), 6).alias("level"))


def errors_of_beginnings(levels: list[int]) -> tuple[list[int], list[int]]:
    """For the first 1, 2, 3 ... levels: their sum of absolute differences from their lower median, and that median."""
    lower, upper, below, above, errors, medians = [], [], 0, 0, [], []
    for level in levels:
        if lower and level > -lower[0]:
            heapq.heappush(upper, level)
            above += level
        else:
            heapq.heappush(lower, -level)
            below += level
        if len(lower) > len(upper) + 1:
            moved = -heapq.heappop(lower)
            heapq.heappush(upper, moved)
            below, above = below - moved, above + moved
        elif len(upper) > len(lower):
            moved = heapq.heappop(upper)
            heapq.heappush(lower, -moved)
            below, above = below + moved, above - moved
        median = -lower[0]
        errors.append(above - median * len(upper) + median * len(lower) - below)
        medians.append(median)
    return errors, medians


def best_split(levels: list[int], least: int) -> tuple[int, int, int, int, int] | None:
    """Where a series of levels is best cut in two: (cut, median before, median after, error uncut, error cut).

    Both parts have at least ``least`` levels. Errors one unit apart count as
    equal; the earliest cut wins. None if no cut lowers the error by more.
    """
    errors, medians = errors_of_beginnings(levels)
    back_errors, back_medians = (x[::-1] for x in errors_of_beginnings(levels[::-1]))
    cuts = range(least, len(levels) - least + 1)
    if not cuts:
        return None
    split = [errors[cut - 1] + back_errors[cut] for cut in cuts]
    best = next(i for i, error in enumerate(split) if error <= min(split) + 1)
    cut = cuts[best]
    return (cut, medians[cut - 1], back_medians[cut], errors[-1], split[best]) if errors[-1] - split[best] > 1 else None


def lasting_shifts(levels: DataFrame, key: str, min_days: int) -> DataFrame:
    """The best split of each key's days (date, level) in two, where it explains them better than none.

    A key's days are gathered in one row, whose size follows the length of the
    history and not the number of readings behind it.
    """
    ship_package(levels.sparkSession.sparkContext)
    names = ["cut", "level_before", "level_after", "error_whole", "error_split"]

    @F.pandas_udf(f"{names[0]} int, " + ", ".join(f"{n} double" for n in names[1:]))
    def split(series: pd.Series) -> pd.DataFrame:
        found = [best_split(np.rint(np.asarray(x) * UNITS).astype(np.int64).tolist(), min_days) for x in series]
        rows = [(r[0], *(x / UNITS for x in r[1:])) if r else (None,) * 5 for r in found]
        return pd.DataFrame(rows, columns=names).astype({"cut": "Int32"} | dict.fromkeys(names[1:], "float64"))

    days = levels.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("date", "level"))).alias("days"))
    cut = days.select(key, "days", split(F.col("days.level")).alias("s")).filter("s.cut is not null")
    return cut.select(
        key, F.size("days").cast("bigint").alias("n_days"), F.expr("days[s.cut].date").alias("shift_date"), *[F.col(f"s.{n}") for n in names[1:]]
    )
