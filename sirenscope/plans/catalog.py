"""Catalog of the named queries that run on a tables folder, by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from sirenscope.plans import enrichment, ingest, maps, models, quality, response, sketches, streams, traffic

_MODULES = (enrichment, response, maps, traffic, quality, ingest, sketches, streams, models)


def _is_query(fn) -> bool:
    code = getattr(fn, "__code__", None)
    return (
        callable(fn)
        and code is not None
        and not fn.__name__.startswith("_")
        and code.co_varnames[:2] == ("spark", "data_dir")
    )


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Every public ``(spark, data_dir, ...)`` query function of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if _is_query(fn) and fn.__module__ == module.__name__:
                found[name] = fn
    return dict(sorted(found.items()))
