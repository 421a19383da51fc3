"""Tables behind a response-time map: vertices, markers, extents, centres and dates.

A map front end offers a date slider and a weather dropdown over
per-segment means drawn on Davidson road vertices; every table it needs is a
Spark query here: means are computed once, joined to segment lines before
the lines are exploded to vertices, and the colour-scale extent enters as a
scalar subquery over the same means.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenscope.functions.geometry import explode_vertices
from sirenscope.functions.time import date_label, midnight_epoch, utc_date
from sirenscope.operators import maps as ops
from sirenscope.operators.inspect import date_extent
from sirenscope.operators import response as resp
from sirenscope.operators.filters import MAP_COUNTY, around_date, filter_condition, filter_county
from sirenscope.operators.simplify import simplify_lines
from sirenscope.plans.common import save, save_and_read, station_weather, utc_range, within
from sirenscope.session import fresh_dir, materialize
from sirenscope.sources.tables import load

# Day the tests and the default map use; the window is ±10 days around it.
DEFAULT_DAY = "2021-07-15"
DEFAULT_DAYS = 10


def county_road_vertices(spark: SparkSession, data_dir: str, county: str = MAP_COUNTY) -> DataFrame:
    """One row per vertex of each segment line of ``county`` (exact match), in order."""
    roads = filter_county(load(spark, data_dir, "roads"), county).select("XDSegID", "FRC", "geometry")
    return explode_vertices(roads)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.county_lines(load(spark, data_dir, "roads"))


def _daily_means(spark: SparkSession, data_dir: str, window: tuple[dt.datetime, dt.datetime] | None = None) -> DataFrame:
    """Weather-weighted daily means per segment; ``window`` limits both scans to a UTC time range."""
    incidents = load(spark, data_dir, "incidents").select("XDSegID", "time_utc", "response_time_sec")
    weather = station_weather(spark, data_dir)
    if window is not None:
        incidents = within(incidents, "time_utc", *window)
        weather = within(weather, "timestamp_utc", *window)
    return resp.response_by_day(incidents, weather)


def _condition_means(spark: SparkSession, data_dir: str) -> DataFrame:
    incidents = load(spark, data_dir, "incidents").select("XDSegID", "time_utc", "response_time_sec")
    return resp.response_by_weather(incidents, station_weather(spark, data_dir))


def _window_means(spark: SparkSession, data_dir: str, day, days: int) -> DataFrame:
    """Segment-day means of the dates ``day ± days``, scanning only that UTC time range."""
    return around_date(_daily_means(spark, data_dir, utc_range(day, days)), day, days)


def _markers(means: DataFrame, lines: DataFrame) -> DataFrame:
    return ops.attach_vertices(means, lines).select("XDSegID", "vertex_idx", "lon", "lat", "date", "avg_response_time_sec")


def _window_markers(spark: SparkSession, data_dir: str, day, days: int) -> DataFrame:
    """Vertex rows of the daily map for ``day ± days``."""
    return _markers(_window_means(spark, data_dir, day, days), _lines(spark, data_dir))


def response_map_by_date(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, days: int = DEFAULT_DAYS, out: str | None = None) -> DataFrame:
    """Write and return the markers of daily mean response per Davidson vertex for ``day ± days``, with marker sizes.

    Only incidents and reports inside the window's UTC range are scanned, and
    the window's means are stored once for both the markers and their extent.
    """
    means = materialize(_window_means(spark, data_dir, day, days))
    lines = _lines(spark, data_dir)
    markers = ops.with_marker_size(_markers(means, lines), ops.on_lines(means, lines))
    return save_and_read(spark, markers, out or fresh_dir(spark, "response_map_by_date"))


def response_map_by_weather(spark: SparkSession, data_dir: str, description: str = "Clear Sky", out: str | None = None) -> DataFrame:
    """Write and return the markers of mean response per Davidson vertex under one exact weather label, with marker sizes.

    The per-segment means (one row per segment) are materialised once, so the
    colour-scale extent and the markers do not each rescan the incidents.
    """
    means = materialize(filter_condition(_condition_means(spark, data_dir), description))
    lines = _lines(spark, data_dir)
    markers = ops.attach_vertices(means, lines).select(
        "XDSegID", "vertex_idx", "lon", "lat", "description", "avg_response_time_sec"
    )
    markers = ops.with_marker_size(markers, ops.on_lines(means, lines))
    return save_and_read(spark, markers, out or fresh_dir(spark, "response_map_by_weather"))


def map_center_by_date(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, days: int = DEFAULT_DAYS) -> DataFrame:
    """Mean latitude and longitude of the daily map's marker rows, and their number."""
    return ops.map_center(_window_markers(spark, data_dir, day, days))


def map_center_by_weather(spark: SparkSession, data_dir: str, description: str = "Clear Sky") -> DataFrame:
    """Mean latitude and longitude of the weather map's marker rows, and their number."""
    means = filter_condition(_condition_means(spark, data_dir), description)
    return ops.map_center(ops.attach_vertices(means, _lines(spark, data_dir)))


def response_extent_window(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, days: int = DEFAULT_DAYS) -> DataFrame:
    """Colour-scale extent of the daily map around ``day``: min and max mean, rows and null means."""
    markers = _window_markers(spark, data_dir, day, days)
    v = F.col("avg_response_time_sec")
    return markers.agg(
        F.min(v).alias("min_avg"),
        F.max(v).alias("max_avg"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(v.isNull(), 1)).alias("n_null"),
    )


def _drawable_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (XDSegID, date) pairs of the daily map. Weather only weights its means, so it is not read."""
    incidents = load(spark, data_dir, "incidents").select("XDSegID", utc_date("time_utc").alias("date"))
    return ops.on_lines(incidents.distinct(), _lines(spark, data_dir))


def _drawable_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.on_lines(_daily_means(spark, data_dir), _lines(spark, data_dir))


def map_date_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date of the daily map as dates, UTC midnight epochs and labels."""
    extent = date_extent(_drawable_days(spark, data_dir))
    return extent.select(
        "min_date",
        "max_date",
        midnight_epoch("min_date").alias("min_epoch"),
        midnight_epoch("max_date").alias("max_epoch"),
        date_label("min_date").alias("min_label"),
        date_label("max_date").alias("max_label"),
    )


def incident_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dates of the daily map table with the number of segments having a mean."""
    return _drawable_days(spark, data_dir).groupBy("date").agg(F.count(F.lit(1)).alias("n_segments"))


def window_extent_every_day(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """For each date of the map domain, the extent the daily map would use were it selected.

    Means are reduced to one row per date, each copied to the ``2 * days + 1``
    dates whose window holds it, and combined per target date: no sliding
    window over a single partition. Dates without any mean in range have a
    null extent and ``n_means`` 0. The per-date table (one row per date) is
    stored once and feeds both the spread and the date domain.
    """
    per_date = materialize(
        _drawable_daily_means(spark, data_dir).groupBy("date").agg(
            F.min("avg_response_time_sec").alias("_lo"),
            F.max("avg_response_time_sec").alias("_hi"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    offsets = per_date.withColumn("_k", F.explode(F.sequence(F.lit(-days), F.lit(days))))
    spread = offsets.select(F.date_add("date", F.col("_k")).alias("date"), "_lo", "_hi", "_n")
    combined = spread.groupBy("date").agg(
        F.min("_lo").alias("min_avg"), F.max("_hi").alias("max_avg"), F.sum("_n").alias("n_means")
    )
    domain = per_date.agg(F.min("date").alias("_first"), F.max("date").alias("_last")).select(
        F.explode(F.sequence("_first", "_last")).alias("date")
    )
    return domain.join(combined, "date", "left").select(
        "date", "min_avg", "max_avg", F.coalesce("n_means", F.lit(0)).cast("bigint").alias("n_means")
    )


def daily_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Davidson vertex with every daily mean of its segment and the date's UTC midnight epoch."""
    vertices = ops.attach_vertices(_daily_means(spark, data_dir), _lines(spark, data_dir))
    return vertices.select(
        "XDSegID", "vertex_idx", "lon", "lat", "date", midnight_epoch("date").alias("epoch"), "avg_response_time_sec"
    )


def daily_response_vertices(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the daily vertex table partitioned by date, so a date range reads only its folders."""
    path = out or fresh_dir(spark, "daily_response_vertices")
    return save_and_read(spark, daily_vertices(spark, data_dir), path, partition_by=("date",))


def condition_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Davidson vertex with every per-label mean of its segment."""
    vertices = ops.attach_vertices(_condition_means(spark, data_dir), _lines(spark, data_dir))
    return vertices.select("XDSegID", "vertex_idx", "lon", "lat", "description", "avg_response_time_sec")


def _store_condition_vertices(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """The per-label vertex table, stored by ``label_key``, a hash of the label.

    The label itself stays a data column: as a folder name, an empty one would come back as null.
    """
    keyed = condition_vertices(spark, data_dir).withColumn("label_key", F.xxhash64("description"))
    return save_and_read(spark, keyed, path, partition_by=("label_key",))


def weather_response_vertices(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the per-label vertex table so that one condition reads only its own folder."""
    path = out or fresh_dir(spark, "weather_response_vertices")
    return _store_condition_vertices(spark, data_dir, path).drop("label_key")


def date_markers(stored: DataFrame, day: str = DEFAULT_DAY, days: int = DEFAULT_DAYS) -> DataFrame:
    """Markers of the dates ``day ± days`` from the stored daily vertex table, reading only those dates."""
    chosen = around_date(stored, day, days)
    return ops.with_marker_size(chosen, chosen)


def condition_markers(stored: DataFrame, description: str = "Clear Sky") -> DataFrame:
    """Markers of one exact label from the stored per-label vertex table, reading only its folder."""
    chosen = filter_condition(stored, description).filter(F.col("label_key") == F.xxhash64(F.lit(description)))
    return ops.with_marker_size(chosen, chosen)


def serve_response_maps(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, days: int = DEFAULT_DAYS, description: str = "Clear Sky"
) -> DataFrame:
    """Store both vertex tables once, then answer a date request and a weather request from them alone.

    ``map`` tells the two apart; marker sizes are scaled within each.
    """
    by_date = daily_response_vertices(spark, data_dir)
    by_label = _store_condition_vertices(spark, data_dir, fresh_dir(spark, "weather_response_vertices"))
    columns = ("map", "XDSegID", "vertex_idx", "lon", "lat", "date", "description", "avg_response_time_sec", "marker_size")
    dated = date_markers(by_date, day, days).withColumns({"map": F.lit("date"), "description": F.lit(None).cast("string")})
    labelled = condition_markers(by_label, description).withColumns({"map": F.lit("weather"), "date": F.lit(None).cast("date")})
    return dated.select(*columns).unionByName(labelled.select(*columns))


def response_map_tiles(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store both response maps summed up into web map tiles of every zoom level, from the whole world down to streets.

    ``map`` is 'date' (a tile per date) or 'weather' (a tile per label). The
    deepest level comes from the markers, the others from the level stored last, a few at
    a time, so each level reads far fewer rows than there are markers. Tiles are stored
    by map and zoom, which can be read alone.
    """
    path, lines = out or fresh_dir(spark, "response_map_tiles"), materialize(_lines(spark, data_dir))
    keys = ("map", "date", "description")
    none = {"date": F.lit(None).cast("date"), "description": F.lit(None).cast("string")}
    by_date = ops.tile_sums(_daily_means(spark, data_dir), lines, ("date",)).withColumns({"map": F.lit("date"), "description": none["description"]})
    by_label = ops.tile_sums(_condition_means(spark, data_dir), lines, ("description",)).withColumns({"map": F.lit("weather"), "date": none["date"]})
    columns = ("map", "zoom", "tile_x", "tile_y", "date", "description", "n_markers", "n_measured", "avg_response_time_sec")
    level = by_date.unionByName(by_label).withColumn("zoom", F.lit(ops.DEEPEST_ZOOM)).select(*columns)
    save(level, path, ("map", "zoom"))
    stored = spark.read.schema(level.schema).parquet(path)
    for deepest, highest in ((ops.DEEPEST_ZOOM, 13), (13, 7), (7, 0)):
        above = ops.upper_tiles(stored, deepest, highest, keys).select(*columns)
        above.hint("rebalance", "map", "zoom").write.mode("append").partitionBy("map", "zoom").parquet(path)
        stored = spark.read.schema(level.schema).parquet(path)
    return stored.select(*columns)


def simplified_roads(spark: SparkSession, data_dir: str, tolerance_m: float = 10.0) -> DataFrame:
    """Each road's line with the fewest of its vertices that keep the dropped ones within ``tolerance_m`` of it."""
    return simplify_lines(load(spark, data_dir, "roads").select("XDSegID", "geometry"), tolerance_m)
