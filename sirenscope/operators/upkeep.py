"""Response means kept up to date load by load: whole days are replaced, and only those that a load touches."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenscope.functions.time import utc_date
from sirenscope.operators.versions import latest_versions
from sirenscope.operators.weather import weighted_measured, with_pair_weights
from sirenscope.session import materialize

VERSIONS = "incident_id long, load_time timestamp, time_utc timestamp, XDSegID long, response_time_sec double, date date"
# Sums over the incident-report pairs of one segment, day and weather label.
SUMS = "XDSegID long, description string, n_pairs long, n_measured long, total double, date date"
LOG = "load int, folder string, date date"


@dataclass(frozen=True)
class ResponseMeans:
    """Current incidents and the sums behind their mean response times, kept by UTC day under ``path``.

    Each load writes the days that it touches, in order, to folders of its own
    and then lists them in a log. Of each day, the load that lists it last counts; so a load
    that fails half way changes nothing, and readers never see half a load.
    Replaced days stay on disk until the owner of the folder removes them.
    One load may run at a time.
    """

    spark: SparkSession
    path: str

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> ResponseMeans:
        """Means of no incidents yet, in the new folder ``path``."""
        spark.createDataFrame([], LOG).coalesce(1).write.parquet(f"{path}/log/start")
        return cls(spark, path)

    def log(self) -> DataFrame:
        """Which load wrote each day, every time it was written."""
        return self.spark.read.schema(LOG).option("recursiveFileLookup", "true").parquet(f"{self.path}/log")

    def read(self, table: str, schema: str, days: list[dt.date] | None = None) -> DataFrame:
        """Rows of ``table`` as they stand, of all days or of ``days``; folders without any of them are not read."""
        log = self.log() if days is None else self.log().filter(F.col("date").isin(days))
        current: dict[str, list[dt.date]] = {}
        for day, folder in log.groupBy("date").agg(F.max_by("folder", "load")).collect():
            current.setdefault(folder, []).append(day)
        read = self.spark.read.schema(schema)
        parts = [read.parquet(f"{self.path}/{table}/{folder}").filter(F.col("date").isin(dates)) for folder, dates in current.items()]
        return reduce(DataFrame.union, parts, self.spark.createDataFrame([], schema))

    def apply(self, batch: DataFrame, weather_sel: DataFrame) -> list[dt.date]:
        """Merge a load of incident versions; returns the days whose means were written anew.

        A version counts if it is later than the one stored. It then replaces that
        one, on whatever day and segment it was, and both days are computed again
        from their incidents. Loads may come in any order and repeatedly. All
        reports of the touched days must be in ``weather_sel``.
        """
        columns = T.StructType.fromDDL(VERSIONS).fieldNames()
        batch = batch.select(*columns[:-1]).withColumn("date", utc_date("time_utc"))
        new = latest_versions(batch)
        stored = self.read("incidents", VERSIONS).select("incident_id", F.col("load_time").alias("_stored"), F.col("date").alias("_was"))
        stored = stored.join(batch.select("incident_id"), "incident_id", "left_semi")
        changed = materialize(new.join(stored, "incident_id", "left").filter("_stored is null or load_time > _stored"))
        touched = changed.select("date").union(changed.select("_was")).filter("date is not null").distinct()
        days = sorted(row.date for row in touched.collect())
        if not days:
            return days
        kept = self.read("incidents", VERSIONS, days).join(changed.select("incident_id"), "incident_id", "left_anti")
        folder = uuid.uuid4().hex
        by_day = lambda rows: rows.repartitionByRange("date").sortWithinPartitions("date").write
        by_day(kept.unionByName(changed.select(*columns))).parquet(f"{self.path}/incidents/{folder}")
        incidents = self.spark.read.schema(VERSIONS).parquet(f"{self.path}/incidents/{folder}")
        weighted = with_pair_weights(incidents, weather_sel, by_label=True)
        sums = weighted.groupBy("XDSegID", "description", "date").agg(
            F.sum("_pairs").alias("n_pairs"),
            weighted_measured("response_time_sec").alias("n_measured"),
            F.sum(F.col("response_time_sec") * F.col("_pairs")).alias("total"),
        )
        by_day(sums).parquet(f"{self.path}/sums/{folder}")
        load = (self.log().agg(F.max("load")).first()[0] or 0) + 1
        entries = self.spark.createDataFrame([(load, folder, day) for day in days], LOG)
        entries.coalesce(1).write.parquet(f"{self.path}/log/{folder}")
        return days

    def means(self) -> DataFrame:
        """Means per segment and day (``mean`` 'day') and per segment and weather label ('weather')."""
        sums = self.read("sums", SUMS)
        result = []
        for name, key, other in (("day", "date", "cast(null as string) description"), ("weather", "description", "cast(null as date) date")):
            grouped = sums.groupBy("XDSegID", key).agg(
                F.sum("n_pairs").alias("n_pairs"),
                F.sum("n_measured").alias("n_measured"),
                F.try_divide(F.sum("total"), F.sum("n_measured")).alias("avg_response_time_sec"),
            )
            grouped = grouped.selectExpr("*", f"'{name}' mean", other)
            result.append(grouped.select("mean", "XDSegID", "date", "description", "n_pairs", "n_measured", "avg_response_time_sec"))
        return result[0].unionByName(result[1])
