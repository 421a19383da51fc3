"""Marker sizing for map layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker diameter range of the response maps.
SIZE_MIN = 2.0
SIZE_MAX = 10.0


def positive_or_zero(x: Column) -> Column:
    """``x`` when it is above 0 and not NaN; 0 otherwise, null included."""
    return F.when((x > 0) & ~F.isnan(x), x).otherwise(F.lit(0.0))


def scale_between(x: Column, lo: Column, hi: Column, size_min: float = SIZE_MIN, size_max: float = SIZE_MAX) -> Column:
    """Min-max scaling ``(x - lo) / (hi - lo) * (size_max - size_min) + size_min``.

    A zero range gives null (not an error under ANSI mode), which
    ``positive_or_zero`` later turns into 0.
    """
    return F.try_divide(x - lo, hi - lo) * F.lit(size_max - size_min) + F.lit(size_min)


def congestion_band(congestion: str) -> Column:
    """Lower end of the tenth that a congestion between 0 and 1 lies in; 1 belongs to the last, null to none."""
    value = F.col(congestion)
    return F.when(value.isNotNull(), F.least(F.floor(value * 10), F.lit(9)) / 10)
