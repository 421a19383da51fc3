"""Column expressions: UTC time buckets, geometry vertices and marker scaling."""

from sirenscope.functions.geometry import explode_vertices, has_vertices, line_points
from sirenscope.functions.scaling import positive_or_zero, scale_between
from sirenscope.functions.time import (
    date_label,
    day_literal,
    epoch_seconds,
    hour_index,
    hour_start,
    midnight_epoch,
    seconds_between,
    shift_days,
    utc_date,
    utc_hour,
    utc_weekday,
    window_start,
    with_date_hour,
)

__all__ = [
    "date_label",
    "day_literal",
    "epoch_seconds",
    "explode_vertices",
    "has_vertices",
    "line_points",
    "hour_index",
    "hour_start",
    "midnight_epoch",
    "positive_or_zero",
    "scale_between",
    "seconds_between",
    "shift_days",
    "utc_date",
    "utc_hour",
    "utc_weekday",
    "window_start",
    "with_date_hour",
]
