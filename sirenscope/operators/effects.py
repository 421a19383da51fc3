"""Least-squares effects of labels on a measure, with the effects of groups and hours taken out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOURS = 24


def label_effects(cells: DataFrame, labels: tuple[str, ...], base: str) -> dict[str, float]:
    """Effect of each label in a model ``measure = group + hour + label``, that of ``base`` being 0.

    ``cells`` has group, hour, label, n (rows) and total (sum of the measure).
    Group effects are taken out by each group's own means. What remains is a
    system with one equation per hour and label, whatever the number of groups:
    tasks add up their groups' shares of it, and only the sum is collected.
    """
    terms = [F.col("hour") == hour for hour in range(HOURS)] + [F.col("label") == x for x in labels if x != base]
    size = len(terms)
    counts = [F.sum(F.when(term, F.col("n")).otherwise(0)).cast("double") for term in terms]
    groups = cells.groupBy("group").agg(F.array(*counts, F.sum("total")).alias("sums"), F.sum("n").alias("n"))

    def between(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        share = np.zeros((size, size + 1))
        for batch in batches:
            if len(batch):
                sums = np.stack(batch["sums"].to_numpy())
                share += (sums[:, :size] / batch["n"].to_numpy()[:, None]).T @ sums
        yield pd.DataFrame({"i": np.arange(size), "row": list(share)})

    shares = groups.mapInPandas(between, "i int, row array<double>")
    shares = shares.groupBy("i").agg(F.array(*[F.sum(F.col("row")[j]) for j in range(size + 1)]).alias("row"))
    system = np.zeros((size, size + 1))
    for i, row in shares.collect():
        system[i] -= row
    column = {x: HOURS + i for i, x in enumerate(x for x in labels if x != base)}
    for hour, label, n, total in cells.groupBy("hour", "label").agg(F.sum("n"), F.sum("total")).collect():
        own = [hour] + ([column[label]] if label in column else [])
        for i in own:
            system[i, own] += n
            system[i, size] += total
    effects = np.linalg.lstsq(system[:, :size], system[:, size], rcond=1e-11)[0]
    return {base: 0.0} | {x: float(effects[i]) for x, i in column.items()}
