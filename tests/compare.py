"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("incidents", "weather", "traffic", "roads", "stations")

# DuckDB type names for the Spark simple type names used by the queries.
DUCK_TYPES = {
    "bigint": {"BIGINT"},
    "int": {"INTEGER"},
    "double": {"DOUBLE"},
    "string": {"VARCHAR"},
    "date": {"DATE"},
    "timestamp": {"TIMESTAMP WITH TIME ZONE"},
    "boolean": {"BOOLEAN"},
}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duck_result(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, [str(t) for t in rel.types], rel.fetchall()


def compare(df, data_dir: str, sql: str) -> None:
    """Assert that Spark's ``df`` and the SQL return the same columns, types and bag of rows."""
    cols, types, expected = duck_result(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    for f, t in zip(df.schema.fields, types):
        allowed = DUCK_TYPES.get(f.dataType.simpleString())
        if allowed is not None:
            assert t in allowed, (f.name, f.dataType.simpleString(), t)
    got = sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in row) for row in expected), key=_sort_key)
    assert len(got) == len(want), f"rows: spark {len(got)} vs sql {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} differing rows, e.g. spark {bad[0][0]} vs sql {bad[0][1]}"


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
