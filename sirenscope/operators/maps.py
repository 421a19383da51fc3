"""Map-ready tables: segment statistics attached to road vertices, with marker sizes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenscope.functions.geometry import explode_vertices, has_vertices
from sirenscope.functions.scaling import SIZE_MAX, SIZE_MIN, positive_or_zero, scale_between
from sirenscope.operators.filters import MAP_COUNTY, filter_county


def county_lines(roads: DataFrame, county: str = MAP_COUNTY) -> DataFrame:
    """(XDSegID, geometry) of the county's segments that have at least one vertex."""
    return filter_county(roads, county).where(has_vertices()).select("XDSegID", "geometry")


def on_lines(stats: DataFrame, lines: DataFrame) -> DataFrame:
    """Statistics rows whose segment has a drawable line in ``lines`` (a semi join)."""
    return stats.join(lines.select("XDSegID"), "XDSegID", "left_semi")


def attach_vertices(stats: DataFrame, lines: DataFrame) -> DataFrame:
    """Every vertex of the segment line next to every statistics row of that segment.

    Rows are joined before the line is exploded, so the shuffle moves one row
    per segment rather than one per vertex. Null segment ids never match.
    """
    joined = stats.join(lines, "XDSegID")
    return explode_vertices(joined)


def value_extent(df: DataFrame, value: str = "avg_response_time_sec") -> DataFrame:
    """One row with the smallest and largest non-null, non-NaN ``value``."""
    v = F.col(value)
    clean = F.when(~F.isnan(v), v)
    return df.agg(F.min(clean).alias("lo"), F.max(clean).alias("hi"))


def with_marker_size(
    markers: DataFrame,
    extent_source: DataFrame,
    value: str = "avg_response_time_sec",
    size_min: float = SIZE_MIN,
    size_max: float = SIZE_MAX,
) -> DataFrame:
    """Append ``marker_size``: ``value`` min-max scaled into [size_min, size_max].

    The extent is taken over ``extent_source`` (the same values as the
    markers, before vertices multiply them) and enters the plan as a scalar
    subquery, so no join or single-partition window is needed. Null, NaN,
    zero-range and non-positive results become 0.
    """
    extent = value_extent(extent_source, value).select(F.struct("lo", "hi")).scalar()
    # One column per step keeps a single subquery: Catalyst does not merge
    # projections when that would repeat a non-trivial expression.
    with_extent = markers.withColumn("_extent", extent)
    sized = with_extent.withColumn(
        "_size", scale_between(F.col(value), F.col("_extent.lo"), F.col("_extent.hi"), size_min, size_max)
    )
    return sized.withColumn("marker_size", positive_or_zero(F.col("_size"))).drop("_extent", "_size")


def map_center(markers: DataFrame) -> DataFrame:
    """One row: plain mean latitude and longitude of the marker rows and their number."""
    return markers.agg(
        F.avg("lat").alias("center_lat"),
        F.avg("lon").alias("center_lon"),
        F.count(F.lit(1)).alias("n_markers"),
    )


# Map tiles of the deepest zoom level: twice as many each way as at the level above.
DEEPEST_ZOOM = 19


def with_tile(places: DataFrame) -> DataFrame:
    """Rows with lon and lat, and the web map tile (tile_x, tile_y) of DEEPEST_ZOOM that holds them.

    Rows without finite coordinates, or outside the map, are left out.
    """
    tiles = 2**DEEPEST_ZOOM
    lat = F.radians("lat")
    x = (F.col("lon") + 180) / 360 * tiles
    y = (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2 * tiles
    inside = places.withColumns({"tile_x": x, "tile_y": y}).filter(f"tile_x >= 0 and tile_x < {tiles} and tile_y >= 0 and tile_y < {tiles}")
    return inside.withColumns({"tile_x": F.floor("tile_x").cast("bigint"), "tile_y": F.floor("tile_y").cast("bigint")})


def tile_sums(means: DataFrame, lines: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Markers per tile of DEEPEST_ZOOM and ``keys``: n_markers, n_measured and their mean.

    ``means`` has one row per segment and ``keys``. Vertices of a line in the same
    tile are counted before the means are attached.
    """
    vertices = with_tile(explode_vertices(lines.select("XDSegID", "geometry")))
    vertices = vertices.groupBy("XDSegID", "tile_x", "tile_y").agg(F.count(F.lit(1)).alias("n_markers"))
    rows = means.join(vertices, "XDSegID").withColumn("n_measured", F.when(F.col("avg_response_time_sec").isNull(), 0).otherwise(F.col("n_markers")))
    return merged_tiles(rows, ("tile_x", "tile_y", *keys))


def merged_tiles(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows with the same ``keys`` as one, the mean weighted by the markers measured."""
    measured = F.sum("n_measured").cast("bigint")
    mean = F.try_divide(F.sum(F.col("avg_response_time_sec") * F.col("n_measured")), measured)
    return rows.groupBy(*keys).agg(F.sum("n_markers").alias("n_markers"), measured.alias("n_measured"), mean.alias("avg_response_time_sec"))


def upper_tiles(tiles: DataFrame, deepest: int, highest: int, keys: tuple[str, ...]) -> DataFrame:
    """Tiles of the levels above ``deepest`` up to ``highest`` (the smaller number), each the sum of its parts in ``tiles``."""
    zoom = F.explode(F.sequence(F.lit(highest), F.lit(deepest - 1))).alias("_zoom")
    above = tiles.filter(F.col("zoom") == deepest).drop("zoom").select("*", zoom).withColumnRenamed("_zoom", "zoom")
    up = {c: F.expr(f"shiftright({c}, {deepest} - zoom)") for c in ("tile_x", "tile_y")}
    return merged_tiles(above.withColumns(up), ("zoom", "tile_x", "tile_y", *keys))
