"""Approximate queries against brute-force answers computed with pandas."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sirenscope.operators.sketches import heavy_hitters
from sirenscope.plans import sketches
from sirenscope.plans.common import current_incidents
from sirenscope.sources.tables import load
from tests.conftest import data_root


def _rank_ok(values: np.ndarray, picked: float, p: float) -> bool:
    """The picked value has some rank r with |r - ceil(p n)| <= 0.01 n + 1."""
    v = np.sort(values)
    n = len(v)
    lo = np.searchsorted(v, picked, side="left") + 1
    hi = np.searchsorted(v, picked, side="right")
    if hi < lo:
        return False
    target = math.ceil(p * n)
    slack = 0.01 * n + 1
    return lo - slack <= target <= hi + slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_response_quantiles_within_rank_bound(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = sketches.approx_response_quantiles(spark, data_dir).toPandas().set_index("XDSegID")
    cur = current_incidents(spark, data_dir).toPandas()
    cur = cur[cur.XDSegID.notna() & cur.response_time_sec.notna()]
    groups = cur.groupby("XDSegID").response_time_sec
    assert len(got) == groups.ngroups
    for seg, values in groups:
        row = got.loc[seg]
        assert row.n_measured == len(values)
        assert _rank_ok(values.to_numpy(), row.median_sec, 0.5)
        assert _rank_ok(values.to_numpy(), row.p90_sec, 0.9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_speed_quantiles_within_rank_bound(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = sketches.approx_speed_quantiles_by_hour(spark, data_dir).toPandas().set_index("hour")
    tr = load(spark, data_dir, "traffic").where(F.col("speed") > 0).select(
        F.pmod(F.floor(F.unix_seconds("measurement_tstamp") / 3600), F.lit(24)).alias("h"), "speed"
    ).toPandas()
    for h, values in tr.groupby("h").speed:
        row = got.loc[h]
        assert row.n_readings == len(values)
        assert _rank_ok(values.to_numpy(), row.median_speed, 0.5)
        assert _rank_ok(values.to_numpy(), row.p95_speed, 0.95)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_segments_within_five_percent(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = sketches.approx_distinct_segments_by_day(spark, data_dir).toPandas().set_index("date")
    inc = load(spark, data_dir, "incidents").select(
        F.date_from_unix_date(F.floor(F.unix_seconds("time_utc") / 86400).cast("int")).alias("d"), "XDSegID"
    ).toPandas()
    exact = inc.groupby("d").agg(n_rows=("XDSegID", "size"), n_segments=("XDSegID", "nunique"))
    assert len(got) == len(exact)
    for d, row in exact.iterrows():
        est = got.loc[d]
        assert est.n_rows == row.n_rows
        if row.n_segments < 20:
            assert est.n_segments == row.n_segments
        else:
            assert abs(est.n_segments - row.n_segments) <= 0.05 * row.n_segments


def _check_heavy(got: pd.DataFrame, keys: pd.Series):
    n = len(keys)
    counts = keys.value_counts()
    got = got.set_index(got.columns[0])
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got.index
        if c < 0.009 * n:
            assert k not in got.index
    for k, row in got.iterrows():
        assert abs(row.est_rows - counts.get(k, 0)) <= 0.001 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_segments_bounds(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = sketches.approx_heavy_segments(spark, data_dir).toPandas()
    keys = load(spark, data_dir, "traffic").select("xd_id").toPandas().xd_id
    _check_heavy(got, keys)


def test_heavy_hitters_with_many_small_keys_and_skew(spark):
    # Made-up keys: one key holds a third of the rows, a few hover near the
    # threshold and thousands are rare, spread over many partitions.
    rng = np.random.default_rng(5)
    keys = np.concatenate([
        np.full(30_000, 7),
        np.repeat(np.arange(100, 110), 950),
        rng.integers(1_000, 60_000, size=60_500),
    ])
    rng.shuffle(keys)
    df = spark.createDataFrame(pd.DataFrame({"k": keys.astype("int64")})).repartition(16)
    got = heavy_hitters(df, "k", support=0.01).toPandas()
    _check_heavy(got, pd.Series(keys))
    assert 7 in set(got.k)
