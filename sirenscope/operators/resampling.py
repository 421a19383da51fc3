"""How certain differences between means are, by drawing the underlying rows anew many times in one pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenscope.operators.response import nearest_rank_quantile
from sirenscope.session import materialize

# With so many draws, the share of outcomes beyond a bound is right to a quarter of a per cent.
DRAWS = 4_000


def difference_intervals(rows: DataFrame, base: str, outside: float = 0.05, draws: int = DRAWS) -> DataFrame:
    """Per label: n_pairs, n_incidents, and diff_sec, low_sec and high_sec of its mean over that of ``base``.

    ``rows`` has one row per incident: its measure, and ``labels`` with the number n of
    its pairs under each label. A share of ``outside`` of all redrawn differences lies
    outside low and high, half on each side. Redraws without a label or without
    ``base`` do not count for it. Without ``base`` there are no rows.

    How often a row is drawn follows a Poisson distribution, independently of all
    others, so tasks draw on their own and only sums meet. Equal rows are
    counted first and drawn together; their number, and with it the work, stops
    growing with the data. Draws depend on the rows only, so results repeat but for
    rounding.
    """
    kinds = rows.groupBy("measure", "labels").agg(F.count(F.lit(1)).alias("rows"))
    kinds = materialize(kinds.withColumn("seed", F.xxhash64("measure", "labels").bitwiseAND(F.lit(2**63 - 1))))

    def redraw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for measure, labels, count, seed in batch.itertuples(index=False):
                times = np.random.default_rng(seed).poisson(count, draws)
                for label in labels:
                    share = sums.setdefault(label["label"], np.zeros((2, draws)))
                    share += np.outer([label["n"], label["n"] * measure], times)
        for label, (n, total) in sums.items():
            yield pd.DataFrame({"label": label, "draw": np.arange(draws), "n": n, "total": total})

    mean = F.try_divide(F.sum("total"), F.sum("n")).alias("mean")
    drawn = kinds.mapInPandas(redraw, "label string, draw int, n double, total double").groupBy("label", "draw").agg(mean)
    drawn = materialize(drawn.filter("mean is not null"))
    over_base = drawn.filter(F.col("label") != base).join(drawn.filter(F.col("label") == base).select("draw", F.col("mean").alias("base")), "draw")
    bound = lambda share: nearest_rank_quantile("mean - base", share)
    bounds = over_base.groupBy("label").agg(bound(outside / 2).alias("low_sec"), bound(1 - outside / 2).alias("high_sec"))

    each = kinds.select("measure", "rows", F.inline("labels"))
    n = F.sum(F.col("rows") * F.col("n"))
    found = each.groupBy("label").agg(n.alias("n_pairs"), F.sum("rows").alias("n_incidents"), (F.sum(F.col("rows") * F.col("n") * F.col("measure")) / n).alias("mean"))
    clear = found.filter(F.col("label") == base).select(F.col("mean").alias("base"))
    return found.join(bounds, "label").join(clear).selectExpr("label", "n_pairs", "n_incidents", "mean - base diff_sec", "low_sec", "high_sec")
