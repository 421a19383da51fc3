"""Tables stored along a space-filling curve, so that lookups by key, by time or by both read few files."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bits of the curve position that the key and the time each take.
BITS = 16
ROWS_PER_FILE = 4_000_000
# Small tables are cut into this many files too, so that a lookup can always skip most of them.
LEAST_FILES = 64
# Steps that move the bits of a 16-bit number apart: shift, then the bits to keep.
SPREAD = ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555))


def key_place(key: Column) -> Column:
    """Where a key lies on its axis: a hash, since keys are looked up one at a time and never as a range."""
    return F.pmod(F.xxhash64(key), F.lit(1 << BITS)).cast("bigint")


def curve_position(key: Column, share: Column) -> Column:
    """Position on a Z-order curve of a key and of a time given as its share (0 to 1) of the whole period."""
    position = F.lit(0).cast("bigint")
    for axis, value in enumerate((F.floor(share * ((1 << BITS) - 1)).cast("bigint"), key_place(key))):
        for shift, mask in SPREAD:
            value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask).cast("bigint"))
        position = position.bitwiseOR(F.shiftleft(value, axis))
    return position


@dataclass(frozen=True)
class LookupStore:
    """A table of timed rows in the new folder ``path``, with a list of what each of its files holds.

    Files follow a curve through the plane of ``key`` and ``time``: each covers a
    small block of keys and a stretch of time, and all have about the same number
    of rows. A key with a large share of the rows gets more files, each with a
    shorter stretch.
    """

    spark: SparkSession
    path: str
    key: str
    time: str

    def write(self, rows: DataFrame) -> None:
        """Store all rows unchanged, repeats included. An existing table is an error, never overwritten."""
        at = F.unix_micros(self.time)
        count, first, last = rows.agg(F.count(F.lit(1)), F.min(at), F.max(at)).first()
        share = F.coalesce(F.try_divide(at - F.lit(first), F.lit(last) - F.lit(first)), F.lit(0.0))
        files = max(LEAST_FILES, -(-count // ROWS_PER_FILE))
        laid = rows.repartitionByRange(files, curve_position(F.col(self.key), share)).sortWithinPartitions(self.key, self.time)
        laid.write.parquet(f"{self.path}/rows")
        held = self.spark.read.schema(rows.schema).parquet(f"{self.path}/rows").select(
            F.col("_metadata.file_name").alias("file"), key_place(F.col(self.key)).alias("place"), F.col(self.time).alias("at")
        )
        held.groupBy("file").agg(
            F.min("place").alias("first_place"), F.max("place").alias("last_place"), F.min("at").alias("first_at"), F.max("at").alias("last_at")
        ).coalesce(1).write.parquet(f"{self.path}/files")

    def find(self, key: int | None = None, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
        """Rows with that key (any, if None) and with ``start <= time < end`` (unbounded, if None).

        Only files whose keys and times can match are opened.
        """
        files, wanted = self.spark.read.parquet(f"{self.path}/files"), F.lit(True)
        if key is not None:
            files = files.filter(key_place(F.lit(key).cast("bigint")).between(F.col("first_place"), F.col("last_place")))
            wanted &= F.col(self.key) == key
        if start is not None:
            files, wanted = files.filter(F.col("last_at") >= F.lit(start)), wanted & (F.col(self.time) >= F.lit(start))
        if end is not None:
            files, wanted = files.filter(F.col("first_at") < F.lit(end)), wanted & (F.col(self.time) < F.lit(end))
        names = [row.file for row in files.select("file").collect()]
        schema = self.spark.read.parquet(f"{self.path}/rows").schema
        if not names:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/rows/{name}" for name in names]).filter(wanted)
