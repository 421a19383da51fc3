"""Input tables of the corpus queries, and the package itself for the workers that process them."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import sirenscope
from sirenscope.session import fresh_dir
from sirenscope.sources.tables import read_table, table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` (documents, pages, benchmark, labels or embeddings) of a tables folder."""
    ship_package(spark.sparkContext)
    return read_table(spark, table_path(data_dir, name))


@lru_cache(1)
def ship_package(context: SparkContext) -> None:
    """Let Python workers import this package on machines where it is not installed."""
    package = Path(sirenscope.__file__).parent
    if package.is_dir():
        archive = Path(tempfile.mkdtemp(prefix="sirenscope-")) / "sirenscope"
        context.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark deletes the shuffle files of each query as soon as it ends.

    For steps that store their results, which need these files no more.
    """
    with _set(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        yield


@contextmanager
def small_batches(spark: SparkSession, size: int) -> Iterator[None]:
    """Within this block, Python workers are sent rows in batches of about ``size`` bytes at most, or a single row.

    For rows so large that the usual number of them fills a worker's memory.
    """
    with _set(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(size)):
        yield


@contextmanager
def _set(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    before = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def scratch_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder for tables that only this block needs; it is removed at the end."""
    path = fresh_dir(spark, job)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def fold(doc_id: str, folds: int) -> F.Column:
    """Fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
