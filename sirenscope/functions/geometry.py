"""Line-string geometry stored as ``array<struct<lon, lat>>``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_points(coordinates: str | Column) -> Column:
    """A line's ``[[lon, lat, ...], ...]`` coordinate arrays as ``array<struct<lon, lat>>``, in order.

    Repeated vertices are kept and any third ordinate is ignored.
    """
    coords = F.col(coordinates) if isinstance(coordinates, str) else coordinates
    return F.transform(coords, lambda p: F.struct(p[0].alias("lon"), p[1].alias("lat")))


def has_vertices(geometry: str = "geometry") -> Column:
    """True when the line has at least one vertex (null and empty lines have none)."""
    return F.coalesce(F.size(F.col(geometry)) > 0, F.lit(False))


def explode_vertices(roads: DataFrame, geometry: str = "geometry", keep: tuple[str, ...] | None = None) -> DataFrame:
    """One row per vertex, in order: ``vertex_idx`` (0-based), ``lon`` and ``lat``.

    Repeated vertices are kept; null or empty geometry gives no rows. ``keep``
    names the columns carried along (all others by default).
    """
    carried = [c for c in (keep if keep is not None else roads.columns) if c != geometry]
    exploded = roads.select(*carried, F.posexplode(geometry).alias("vertex_idx", "_vertex"))
    return exploded.select(
        *carried,
        F.col("vertex_idx").cast("int").alias("vertex_idx"),
        F.col("_vertex.lon").alias("lon"),
        F.col("_vertex.lat").alias("lat"),
    )
