"""Inspection helpers: previews, extents, distinct values and counts, all as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 20, order_by: tuple[str, ...] = ()) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a per-task top-n, then a merge)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows, repeats included."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def date_extent(df: DataFrame, date_col: str = "date") -> DataFrame:
    """One row with the first and last date (nulls when there are no rows)."""
    return df.agg(F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of a column with how often each occurs (null is one value)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
