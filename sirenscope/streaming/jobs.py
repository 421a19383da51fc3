"""Structured Streaming jobs over arriving incidents and traffic readings.

Every job reads Parquet files as they land in a folder, writes through a
checkpointed sink and can be stopped and restarted at any point without
losing or repeating rows:

* enrichment and deduplication append to a file sink, whose commit log makes
  each micro-batch visible exactly once;
* running aggregates append per-batch partial sums to a table keyed by batch
  id; every attempt at a batch writes its own run folder and readers take one
  complete run per batch, so a replayed batch is neither lost nor counted
  twice and nothing is deleted. No aggregation state is kept between batches,
  so rows that arrive weeks or months late still count and state never grows;
* matching two streams keeps what arrived in tables of the same kind, so each
  batch is an ordinary join with the stored rows of the time it covers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sirenscope.functions.time import utc_date, window_start
from sirenscope.operators.traffic import READING_COLS, _reading_order, band_join
from sirenscope.operators.weather import join_weather

DAY_SEC = 86400


def read_stream(
    spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose name matches ``glob``, in arrival order."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(writer, once: bool) -> StreamingQuery:
    """Start ``writer``; with ``once`` process everything available, then stop."""
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return query


def enrich_with_weather(incidents: DataFrame, weather_sel: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append every arriving incident with the selected reports of its UTC hour to ``out``.

    A stream-static left join: the report table is fixed and broadcast when
    its size allows, so lateness of the incident rows does not matter.
    """
    cols = ("incident_id", "time_utc", "XDSegID", "response_time_sec")
    enriched = join_weather(incidents.select(*cols), weather_sel, ("station_id", "timestamp_utc", "description"))
    enriched = enriched.select(*cols, "date", "hour", "station_id", "timestamp_utc", "description")
    writer = enriched.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out)
    return _run(writer.outputMode("append"), once)


def deduplicate_versions(incidents: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append each distinct (incident_id, load_time) once, however far apart its copies arrive.

    The seen keys live in the streaming state store; use the RocksDB provider
    for large histories.
    """
    unique = incidents.dropDuplicates(["incident_id", "load_time"])
    writer = unique.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out)
    return _run(writer.outputMode("append"), once)


def _partials_writer(partials, out: str):
    """foreachBatch sink writing each batch's partial sums to ``out/partials/batch=<id>/run=<attempt>``.

    A run counts once a row in ``out/finished`` names it, which is written last.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        run = uuid.uuid4().hex
        partials(batch).write.mode("errorifexists").parquet(_run_path(out, "partials", batch_id, run))
        _finish(batch.sparkSession, out, batch_id, run)

    return write


def _run_path(out: str, table: str, batch_id: int, run: str) -> str:
    return f"{out}/{table}/batch={batch_id}/run={run}"


def _finish(spark: SparkSession, out: str, batch_id: int, run: str) -> None:
    finished = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch"), F.lit(run).alias("run"))
    finished.coalesce(1).write.mode("append").parquet(f"{out}/finished")


def read_partials(spark: SparkSession, out: str, table: str = "partials") -> DataFrame:
    """The rows of ``table`` from one finished run per batch; what a crash left of other runs is not read."""
    parts = spark.read.parquet(f"{out}/{table}")
    chosen = spark.read.parquet(f"{out}/finished").groupBy("batch").agg(F.min("run").alias("run"))
    return parts.join(chosen, ["batch", "run"], "left_semi")


def _daily_partials(batch: DataFrame) -> DataFrame:
    return batch.groupBy("XDSegID", utc_date("time_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("response_time_sec").alias("sum_response"),
        F.count("response_time_sec").alias("n_measured"),
    )


def running_daily_response(incidents: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Maintain per-batch partial sums of response time per segment and UTC day in ``out``."""
    writer = incidents.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _partials_writer(_daily_partials, out)
    )
    return _run(writer, once)


def daily_response_table(spark: SparkSession, out: str) -> DataFrame:
    """Current daily means from the partial sums: one row per segment and day window."""
    parts = read_partials(spark, out)
    merged = parts.groupBy("XDSegID", "day").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("sum_response").alias("_sum"), F.sum("n_measured").alias("_n")
    )
    start = F.unix_date("day").cast("bigint") * DAY_SEC
    return merged.select(
        "XDSegID",
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + DAY_SEC).alias("window_end"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.try_divide(F.col("_sum"), F.col("_n")).alias("avg_response_time_sec"),
    )


def _window_partials(seconds: int):
    def partials(batch: DataFrame) -> DataFrame:
        valid = batch.where(F.col("speed") > 0)
        return valid.groupBy("xd_id", window_start("measurement_tstamp", seconds).alias("window_start")).agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.sum("speed").alias("sum_speed"),
            F.min("speed").alias("min_speed"),
            F.sum("congestion").alias("sum_congestion"),
            F.count("congestion").alias("n_congestion"),
        )

    return partials


def running_speed_windows(traffic: DataFrame, out: str, checkpoint: str, seconds: int = 900, once: bool = True) -> StreamingQuery:
    """Maintain per-batch partial speed summaries per segment and aligned window in ``out``."""
    writer = traffic.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _partials_writer(_window_partials(seconds), out)
    )
    return _run(writer, once)


def speed_window_table(spark: SparkSession, out: str, seconds: int = 900) -> DataFrame:
    """Current window summaries merged from the partials."""
    merged = read_partials(spark, out).groupBy("xd_id", "window_start").agg(
        F.sum("n_readings").alias("_n"),
        F.sum("sum_speed").alias("_speed"),
        F.min("min_speed").alias("min_speed"),
        F.sum("sum_congestion").alias("_cong"),
        F.sum("n_congestion").alias("_ncong"),
    )
    return merged.select(
        "xd_id",
        "window_start",
        F.timestamp_seconds(F.unix_seconds("window_start") + seconds).alias("window_end"),
        F.col("_n").cast("bigint").alias("n_readings"),
        (F.col("_speed") / F.col("_n")).alias("avg_speed"),
        "min_speed",
        F.try_divide(F.col("_cong"), F.col("_ncong")).alias("avg_congestion"),
    )


def _near_in_time(rows: DataFrame, column: str, others: DataFrame, other_column: str, tolerance_sec: int) -> DataFrame:
    """The ``rows`` of the time that ``others`` cover, so that only files of that time are read."""
    first, last = others.agg(F.unix_seconds(F.min(other_column)), F.unix_seconds(F.max(other_column))).first()
    if first is None:
        return rows.limit(0)
    bounds = (F.timestamp_seconds(F.lit(t)) for t in (first - tolerance_sec, last + tolerance_sec + 1))
    return rows.where(F.col(column).between(*bounds))


def _sides(arrived: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The incidents and the readings among rows that hold one or the other."""
    incidents = arrived.where(F.col("incident.XDSegID").isNotNull()).select("incident.*")
    return incidents, arrived.where(F.col("reading.xd_id").isNotNull()).select("reading.*")


def _pairs_writer(out: str, tolerance_sec: int, watermark: str | None):
    """foreachBatch sink storing what arrived, and its pairs with all that arrived so far, each pair once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, run = batch.sparkSession, uuid.uuid4().hex
        path = _run_path(out, "arrived", batch_id, run)
        batch.write.mode("errorifexists").parquet(path)
        new_incidents, new_readings = _sides(spark.read.parquet(path))
        pairs = band_join(new_incidents, new_readings, tolerance_sec, tolerance_sec)
        if batch_id > 0:
            incidents, readings = _sides(read_partials(spark, out, "arrived").where(F.col("batch") < batch_id))
            if watermark:
                latest = [rows.agg(F.unix_seconds(F.max(at))).first()[0] for rows, at in ((incidents, "time_utc"), (readings, "measurement_tstamp"))]
                if None not in latest:
                    oldest = F.timestamp_seconds(F.lit(min(latest) - tolerance_sec)) - F.expr(f"INTERVAL {watermark}")
                    incidents, readings = incidents.where(F.col("time_utc") >= oldest), readings.where(F.col("measurement_tstamp") >= oldest)
            readings = _near_in_time(readings, "measurement_tstamp", new_incidents, "time_utc", tolerance_sec)
            incidents = _near_in_time(incidents, "time_utc", new_readings, "measurement_tstamp", tolerance_sec)
            pairs = pairs.unionByName(band_join(new_incidents, readings, tolerance_sec, tolerance_sec))
            pairs = pairs.unionByName(band_join(incidents, new_readings, tolerance_sec, tolerance_sec))
        pairs.write.mode("errorifexists").parquet(_run_path(out, "pairs", batch_id, run))
        _finish(spark, out, batch_id, run)

    return write


def match_nearby_readings(
    incidents: DataFrame,
    readings: DataFrame,
    out: str,
    checkpoint: str,
    tolerance_sec: int = 300,
    watermark: str | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Append every (incident version, valid reading) pair of a segment within the tolerance.

    Both streams are read by one query. Each batch is joined in itself, its
    incidents with the readings of earlier batches, and its readings with the
    incidents of earlier batches, so a pair is found once, whichever side
    arrives later. Without ``watermark`` both sides stay joinable forever; with
    one, stored rows older than it are no longer looked at.
    """
    inc = incidents.where(F.col("XDSegID").isNotNull()).select(F.struct("incident_id", "load_time", "time_utc", "XDSegID").alias("incident"))
    rd = readings.where(F.col("speed") > 0).select(F.struct("xd_id", *READING_COLS).alias("reading"))
    arrived = inc.unionByName(rd, allowMissingColumns=True)
    writer = arrived.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_pairs_writer(out, tolerance_sec, watermark))
    return _run(writer, once)


def nearest_match_table(spark: SparkSession, out: str) -> DataFrame:
    """The nearest matched reading per incident version, from the appended pairs."""
    pairs = read_partials(spark, out, "pairs")
    fields = ["time_utc", "XDSegID", "measurement_tstamp", "delta_sec", *READING_COLS[1:]]
    best = F.min(F.struct(*_reading_order(F.abs(F.col("delta_sec"))), *[F.col(c).alias(f"_{i}") for i, c in enumerate(fields)]))
    picked = pairs.groupBy("incident_id", "load_time").agg(best.alias("_b"))
    return picked.select("incident_id", "load_time", *[F.col(f"_b._{i}").alias(c) for i, c in enumerate(fields)])


__all__ = [
    "daily_response_table",
    "deduplicate_versions",
    "enrich_with_weather",
    "match_nearby_readings",
    "nearest_match_table",
    "read_stream",
    "running_daily_response",
    "running_speed_windows",
    "speed_window_table",
]
