"""Approximate quantiles and distinct counts from mergeable sketches, and the most frequent keys.

Each sketch is built per task and merged in the shuffle, so memory per task is
bounded by the sketch size, never by the number of rows of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenscope.session import materialize

# Rank accuracy of percentile_approx: rank error at most n / accuracy (0.1% of a group),
# ten times inside a 1% rank tolerance while keeping per-group sketches small.
QUANTILE_ACCURACY = 1_000
# log2 of the HLL sketch size: relative standard error about 1.04 / sqrt(2 ** 14) = 0.8%.
HLL_LG_K = 14


def approx_quantiles(value: str, probabilities: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of approximate quantiles (input values) with rank error at most n / accuracy."""
    return F.percentile_approx(F.col(value), probabilities, accuracy)


def approx_distinct(value: str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated distinct non-null values from a mergeable HLL sketch (exact for small counts)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)), F.lit(0)).cast("bigint")


def heavy_hitters(df: DataFrame, key: str, support: float = 0.01) -> DataFrame:
    """Keys holding at least ``support`` of all rows, with their row counts, in one pass.

    Every task counts its own keys before the shuffle, so a frequent key moves
    as one row per task. The counts are stored once, for the total and the result.
    """
    counts = materialize(df.groupBy(key).agg(F.count(F.lit(1)).alias("est_rows")))
    total = counts.select(F.sum("est_rows")).scalar()
    return counts.where(F.col(key).isNotNull() & (F.col("est_rows") >= F.lit(support) * total))
