"""Listing of the data files under a storage prefix."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_prefix(spark: SparkSession, uri: str) -> DataFrame:
    """Table of the non-empty files below ``uri`` at any depth.

    Columns: ``relative_path`` (below ``uri``, ``/``-separated), ``path`` (as
    the storage reports it), ``name`` (base name) and ``length`` in bytes.
    Only file metadata is read, never the contents, so the listed files can
    afterwards be read in place. Names starting with ``_`` or ``.`` are
    hidden by Spark's file listing.
    """
    base = uri.rstrip("/")
    # The listing reports qualified paths (for example file:/a/b); match on the
    # part of the prefix after its scheme and leading slashes.
    key = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", base).lstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(base)
        .select("path", "length")
        .where(F.col("length") > 0)
    )
    offset = F.instr(F.col("path"), F.lit(key)) + F.lit(len(key))
    return files.select(
        F.substring(F.col("path"), offset, F.length("path")).alias("relative_path"),
        "path",
        F.substring_index("path", "/", -1).alias("name"),
        F.col("length").cast("bigint").alias("length"),
    )
