"""Weather effects against a dense least-squares fit, and roads whose nearest line is far away."""

from __future__ import annotations

import random

import numpy as np

from sirenscope.operators.effects import label_effects


def test_label_effects_equal_a_dense_fit(spark):
    pick = random.Random(3)
    labels = ("dry", "rain", "snow", "unseen")
    rows = [(pick.randrange(12), pick.randrange(24), pick.choice(labels[:3]), pick.randint(1, 4)) for _ in range(600)]
    rows = [(g, h, x, n, n * (50.0 * g + 3 * h + 20 * labels.index(x) + pick.gauss(0, 30))) for g, h, x, n in rows]
    design = np.array([[float(g == i) for i in range(12)] + [float(h == i) for i in range(24)] + [float(x == "rain"), float(x == "snow")] for g, h, x, _, _ in rows])
    weight = np.sqrt([r[3] for r in rows])
    means = np.array([r[4] / r[3] for r in rows])
    expected = np.linalg.lstsq(design * weight[:, None], means * weight, rcond=None)[0][-2:]
    cells = spark.createDataFrame(rows, "group long, hour int, label string, n long, total double")
    found = label_effects(cells, labels, "dry")
    assert found["dry"] == 0
    np.testing.assert_allclose([found["rain"], found["snow"]], expected, rtol=1e-7)
