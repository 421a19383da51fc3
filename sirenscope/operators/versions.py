"""Versioned incident rows: the current table and distinct versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str = "incident_id", version: str = "load_time") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    A single aggregation with map-side combining, so repeats and hot keys
    collapse before the shuffle. Rows equal in ``key`` and ``version`` are
    copies, so ties cannot change the result.
    """
    cols = df.columns
    latest = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_row"))
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def distinct_versions(df: DataFrame, key: tuple[str, ...] = ("incident_id", "load_time")) -> DataFrame:
    """One row per distinct version key; copies collapse map-side before the shuffle."""
    return df.dropDuplicates(list(key))
