"""Named queries over a folder of input tables; each takes (spark, data_dir, ...) and returns a DataFrame.

Next to the query modules, ``<query>.sql`` files state in plain SQL (DuckDB
dialect, over views named incidents, weather, traffic and roads) what each
deterministic query returns; the test suite compares the Spark results with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The reference SQL stating what query ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
