"""Part-file folder reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Names that contain both "part-" and ".parquet", in either order.
PART_FILE_GLOB = "{*part-*.parquet*,*.parquet*part-*}"


def read_parts(spark: SparkSession, directory: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the part files of a folder as one table.

    Only files whose name contains ``part-`` and ``.parquet`` are read, so
    ``_SUCCESS`` markers, notes and stray Parquet files are ignored; Spark
    skips zero-byte files. ``key=value`` sub-folders become partition columns.
    """
    reader = spark.read.option("pathGlobFilter", PART_FILE_GLOB)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(directory)
