"""Readers for the four input tables and for raw file layouts."""

from sirenscope.sources.geojson import read_geojson
from sirenscope.sources.listing import scan_prefix
from sirenscope.sources.parts import read_parts
from sirenscope.sources.tables import (
    INCIDENTS,
    ROADS,
    TRAFFIC,
    WEATHER,
    load,
    read_table,
    table_path,
)

__all__ = [
    "INCIDENTS",
    "ROADS",
    "TRAFFIC",
    "WEATHER",
    "load",
    "read_geojson",
    "read_parts",
    "read_table",
    "scan_prefix",
    "table_path",
]
