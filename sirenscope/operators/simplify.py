"""Lines with fewer vertices that look the same."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenscope.operators.nearest import METRES_PER_LAT, METRES_PER_LON, is_finite
from sirenscope.session import ship_package


def fits(points: np.ndarray, first: int, last: int, tolerance: float) -> bool:
    """Whether all points between two are within ``tolerance`` of the straight stretch that joins them."""
    start, along = points[first], points[last] - points[first]
    between = points[first + 1 : last] - start
    length = along @ along
    share = np.clip(between @ along / length, 0, 1) if length else np.zeros(len(between))
    return bool(np.all(np.hypot(*(between - share[:, None] * along).T) <= tolerance))


def in_sight(points: np.ndarray, first: int, tolerance: float) -> np.ndarray:
    """Later points that a stretch from ``first`` may lead to, judged by its direction alone.

    Every point further away than ``tolerance`` narrows the directions that pass
    near enough to it.
    """
    ahead = points[first + 1 :] - points[first]
    distance, angle = np.hypot(*ahead.T), np.arctan2(ahead[:, 1], ahead[:, 0])
    far = distance > tolerance
    if not far.any():
        return np.arange(first + 1, len(points))
    angle = (angle - angle[far.argmax()] + np.pi) % (2 * np.pi) - np.pi
    slack = np.where(far, np.arcsin(tolerance / np.maximum(distance, tolerance)) + 1e-9, np.inf)
    low, high = np.maximum.accumulate(angle - slack), np.minimum.accumulate(angle + slack)
    open_ = np.append(True, (angle[1:] >= low[:-1]) & (angle[1:] <= high[:-1]))
    return first + 1 + np.flatnonzero(open_)


def fewest_points(points: np.ndarray, tolerance: float) -> list[int]:
    """Numbers of the fewest points to keep, with the first and the last, for ``fits`` to hold between neighbours.

    A breadth-first search over allowed stretches: points reached with one stretch, then with two, and so on.
    """
    end = len(points) - 1
    if end < 2:
        return list(range(len(points)))
    before, latest = {0: 0}, [0]
    while end not in before:
        reached = []
        for i in latest:
            for j in in_sight(points, i, tolerance)[::-1].tolist():
                if j not in before and fits(points, i, j, tolerance):
                    before[j] = i
                    reached.append(j)
                    if j == end:
                        break
            if end in before:
                break
        latest = reached
    kept = [end]
    while kept[-1]:
        kept.append(before[kept[-1]])
    return kept[::-1]


def simplify_lines(roads: DataFrame, tolerance_m: float) -> DataFrame:
    """XDSegID, n_vertices, n_kept and ``geometry`` with the fewest vertices that ``tolerance_m`` allows.

    Every dropped vertex is at most that far from the stretch that replaces it.
    Vertices without finite coordinates are removed first. Null lines stay null
    and empty ones empty. Lines are simplified one by one, in batches of rows.
    """
    ship_package(roads.sparkSession.sparkContext)

    @F.pandas_udf("array<int>")
    def kept(lon: pd.Series, lat: pd.Series) -> pd.Series:
        lines = (np.column_stack([x * METRES_PER_LON, y * METRES_PER_LAT]) for x, y in zip(lon, lat))
        return pd.Series([fewest_points(points, tolerance_m) for points in lines])

    whole = F.filter("geometry", lambda p: is_finite(p["lon"]) & is_finite(p["lat"]))
    lines = roads.select("XDSegID", whole.alias("g"))
    # Short lines stay as they are and need no Python.
    long = F.when(F.size("g") > 2, F.col("g"))
    chosen = lines.withColumn("kept", kept(F.coalesce(long["lon"], F.array().cast("array<double>")), F.coalesce(long["lat"], F.array().cast("array<double>"))))
    line = F.when(F.size("g") > 2, F.transform("kept", lambda i: F.get("g", i))).otherwise(F.col("g"))
    number = lambda c: F.coalesce(F.size(c), F.lit(0)).cast("bigint")
    return chosen.select("XDSegID", "g", line.alias("geometry")).select("XDSegID", number("g").alias("n_vertices"), number("geometry").alias("n_kept"), "geometry")
