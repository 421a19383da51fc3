"""Simplified lines, map tiles, roads that meet, far places and lasting shifts, against plain searches."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sirenscope.operators.shifts import best_split
from sirenscope.operators.simplify import fewest_points, simplify_lines
from sirenscope.plans.maps import response_map_tiles
from sirenscope.plans.traffic import congestion_spread, incident_traffic_profile, segment_congestion_shifts
from sirenscope.sources.tables import load


def apart(p, a, b) -> float:
    """Distance of a point from a straight stretch."""
    along = b - a
    share = np.clip((p - a) @ along / (along @ along), 0, 1) if along.any() else 0.0
    return float(np.hypot(*(p - a - share * along)))


def fewest_by_trying_all(points: np.ndarray, tolerance: float) -> int:
    best = [1] + [10**9] * (len(points) - 1)
    for j in range(1, len(points)):
        for i in range(j):
            if best[i] + 1 < best[j] and all(apart(points[k], points[i], points[j]) <= tolerance for k in range(i + 1, j)):
                best[j] = best[i] + 1
    return best[-1]


@pytest.mark.parametrize("seed", range(12))
def test_simplified_line_is_the_shortest_allowed(seed):
    rng = np.random.default_rng(seed)
    step = [rng.normal(size=(45, 2)) * 8, rng.normal(size=(45, 2)) * 3 + [6, 0], rng.integers(-1, 2, (45, 2)) * 5.0][seed % 3]
    points = step.cumsum(axis=0)
    kept = fewest_points(points, 10.0)
    assert kept[0] == 0 and kept[-1] == len(points) - 1 and len(kept) == fewest_by_trying_all(points, 10.0)
    assert all(apart(points[k], points[i], points[j]) <= 10.0 for i, j in itertools.pairwise(kept) for k in range(i, j))


def test_long_straight_line_ends_soon():
    points = np.column_stack([np.arange(20_000.0), np.sin(np.arange(20_000.0))])
    assert fewest_points(points, 10.0) == [0, 19_999]


def test_lines_without_much_to_simplify(spark):
    at = lambda *xy: [{"lon": x, "lat": y} for x, y in xy]
    lines = {1: None, 2: [], 3: at((1.0, 1.0)), 4: at((1.0, 1.0), (1.0, 1.0)), 5: at((0.0, 0.0), (None, 1.0), (float("nan"), 2.0), (1e-5, 0.0), (2e-5, 0.0))}
    roads = spark.createDataFrame(list(lines.items()), "XDSegID long, geometry array<struct<lon: double, lat: double>>")
    got = {r.XDSegID: (r.n_vertices, r.n_kept, r.geometry and [(p.lon, p.lat) for p in r.geometry]) for r in simplify_lines(roads, 10.0).collect()}
    assert got == {1: (0, 0, None), 2: (0, 0, []), 3: (1, 1, [(1.0, 1.0)]), 4: (2, 2, [(1.0, 1.0)] * 2), 5: (3, 2, [(0.0, 0.0), (2e-5, 0.0)])}


def test_each_tile_is_the_sum_of_its_four_parts(spark, sf_small):
    tiles = response_map_tiles(spark, sf_small)
    same = ["map", "zoom", "tile_x", "tile_y", "date", "description"]
    parts = tiles.filter("zoom > 0").withColumns({"zoom": F.col("zoom") - 1, "tile_x": F.expr("tile_x div 2"), "tile_y": F.expr("tile_y div 2")})
    parts = parts.groupBy(*same).agg(F.sum("n_markers"), F.sum("n_measured"))
    whole = tiles.filter("zoom < 19").select(*same, "n_markers", "n_measured")
    assert whole.exceptAll(parts).count() == 0 == parts.exceptAll(whole).count()
    assert all("map=date/zoom=12" in f for f in tiles.filter("map = 'date' and zoom = 12").select(F.input_file_name()).distinct().toPandas().iloc[:, 0])


def to_line(p, line) -> float:
    return min(apart(p, a, b) for a, b in itertools.pairwise(line if len(line) > 1 else [*line, *line]))


def test_own_road_agrees_with_the_traffic_profile(spark, sf_mid):
    columns = ("minutes", "n_readings", "n_incidents")
    spread = congestion_spread(spark, sf_mid)
    own = {tuple(r) for r in spread.filter("hops = 0").select(*columns).collect()}
    assert own == {tuple(r) for r in incident_traffic_profile(spark, sf_mid).select(*columns).collect()}


def test_best_split_equals_trying_every_cut():
    rng = random.Random(1)
    error = lambda part: sum(abs(x - sorted(part)[(len(part) - 1) // 2]) for x in part)
    for _ in range(200):
        levels = [rng.randint(-3, 3) + (4 if i > 12 else 0) * rng.randint(0, 1) for i in range(rng.randint(0, 25))]
        cuts = {cut: error(levels[:cut]) + error(levels[cut:]) for cut in range(3, len(levels) - 2)}
        got = best_split(levels, 3)
        best = next((c for c in cuts if cuts[c] <= min(cuts.values()) + 1), None)
        assert (got and got[0]) == (best if best and error(levels) - cuts[best] > 1 else None)


def test_planted_roadworks_are_found_and_quiet_segments_stay_quiet(spark, sf_small, scratch):
    """Made-up readings: congestion follows the hour, and on segment 1 it rises for good on 20 February."""
    hours = spark.range(0, 24 * 80).selectExpr("id", "timestamp_seconds(1609459200 + id * 3600) measurement_tstamp")
    rows = hours.join(spark.range(1, 3).withColumnRenamed("id", "xd_id"))
    usual = "0.1 + 0.02 * (id % 24) + if(xd_id = 1 and id >= 50 * 24, 0.2, 0)"
    made = rows.selectExpr("xd_id", "measurement_tstamp", f"{usual} congestion")
    shape = load(spark, sf_small, "traffic").limit(0)
    shape.unionByName(made, allowMissingColumns=True).write.parquet(f"{scratch}/traffic.parquet")
    (row,) = segment_congestion_shifts(spark, scratch).collect()
    assert (row.xd_id, str(row.shift_date), row.n_days) == (1, "2021-02-20", 80)
    assert row.level_after - row.level_before == pytest.approx(0.2)
