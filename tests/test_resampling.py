"""Intervals around differences of means, against plain redrawing and against a known effect."""

from __future__ import annotations

import numpy as np

from sirenscope.operators.resampling import difference_intervals

SCHEMA = "incident_id long, measure double, labels array<struct<label: string, n: long>>"


def made(rng, n: int, effect: float) -> list[tuple]:
    """Made-up incidents, each under one or both labels; snow adds ``effect`` seconds."""
    snow = rng.random(n) < 0.3
    measure = np.round(rng.exponential(100, n) + effect * snow, 1)
    labels = [[("Clear Sky", 1), ("Snow", 2)] if s and i % 5 == 0 else [("Snow" if s else "Clear Sky", 1)] for i, s in enumerate(snow)]
    return [(i, float(m), own) for i, (m, own) in enumerate(zip(measure, labels))]


def test_bounds_leave_out_the_stated_share_of_plain_redraws(spark):
    rng = np.random.default_rng(1)
    for size in (12, 300):
        rows = made(rng, size, 50.0)
        (row,) = difference_intervals(spark.createDataFrame(rows, SCHEMA), "Clear Sky").collect()
        r = np.array([m for _, m, _ in rows])
        n = {x: np.array([dict(own).get(x, 0) for *_, own in rows]) for x in ("Snow", "Clear Sky")}
        times = rng.multinomial(size, np.full(size, 1 / size), 20_000)
        with np.errstate(invalid="ignore"):
            outcomes = times @ (n["Snow"] * r) / (times @ n["Snow"]) - times @ (n["Clear Sky"] * r) / (times @ n["Clear Sky"])
        outcomes = outcomes[~np.isnan(outcomes)]
        assert (row.label, row.n_pairs, row.n_incidents) == ("Snow", n["Snow"].sum(), (n["Snow"] > 0).sum())
        assert np.isclose(row.diff_sec, np.average(r, weights=n["Snow"]) - np.average(r, weights=n["Clear Sky"]))
        assert np.mean(outcomes < row.low_sec) <= 0.04 and np.mean(outcomes <= row.low_sec) >= 0.01
        assert np.mean(outcomes > row.high_sec) <= 0.04 and np.mean(outcomes >= row.high_sec) >= 0.01


def test_known_effect_is_covered_and_results_repeat(spark):
    rng, covered = np.random.default_rng(2), 0
    for _ in range(12):
        rows = spark.createDataFrame(made(rng, 400, 30.0), SCHEMA)
        (row,) = difference_intervals(rows, "Clear Sky", draws=500).collect()
        covered += row.low_sec <= 30 <= row.high_sec
    # Snow pairs under both labels lift the clear mean a little; 95 per cent of 12 is 11.4.
    assert covered >= 9
    (again,) = difference_intervals(rows.repartition(7), "Clear Sky", draws=500).collect()
    assert np.allclose(again[3:], row[3:], rtol=1e-12)


def test_without_a_base_there_are_no_rows(spark):
    rows = spark.createDataFrame([(1, 5.0, [("Snow", 1)])], SCHEMA)
    assert difference_intervals(rows, "Clear Sky").collect() == []
    assert difference_intervals(rows.limit(0), "Clear Sky").collect() == []
