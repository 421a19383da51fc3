"""Command line: list the queries, or run one on a tables folder and store its result.

    python -m sirenscope list
    python -m sirenscope run response_map_by_date /data/tables /data/out/markers --param day=2021-07-15
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from sirenscope.plans.catalog import catalog


def _coerce(fn, key: str, text: str):
    default = inspect.signature(fn).parameters[key].default
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sirenscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query names")
    run = sub.add_parser("run", help="run one query and write its result as Parquet")
    run.add_argument("query")
    run.add_argument("tables", help="folder holding incidents.parquet, weather.parquet, traffic.parquet, roads.parquet, stations.parquet")
    run.add_argument("out", help="new folder for the result; ingest jobs store accepted and quarantine tables in it")
    run.add_argument("--param", action="append", default=[], help="query parameter as name=value")
    args = parser.parse_args(argv)
    queries = catalog()
    if args.command == "list":
        for name, fn in queries.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    fn = queries[args.query]
    params = dict(p.split("=", 1) for p in args.param)
    kwargs = {k: _coerce(fn, k, v) for k, v in params.items()}
    spark = SparkSession.builder.appName(f"sirenscope-{args.query}").config("spark.ui.enabled", "false").getOrCreate()
    if "out" in inspect.signature(fn).parameters:
        fn(spark, args.tables, out=args.out, **kwargs)
    else:
        fn(spark, args.tables, **kwargs).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
