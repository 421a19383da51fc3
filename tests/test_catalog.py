"""The query catalog and the command line."""

from __future__ import annotations

import os

from sirenscope.__main__ import main
from sirenscope.plans.catalog import catalog


def test_command_line_runs_a_query(spark, sf_small, scratch, capsys):
    main(["list"])
    assert "response_map_by_date:" in capsys.readouterr().out
    out = os.path.join(scratch, "markers")
    main(["run", "response_map_by_date", sf_small, out, "--param", "day=2021-07-15", "--param", "days=3"])
    got = spark.read.parquet(out)
    assert "marker_size" in got.columns
    assert got.where("date < DATE'2021-07-12' OR date > DATE'2021-07-18'").count() == 0
