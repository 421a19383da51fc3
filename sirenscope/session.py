"""Session-level helpers: working folders and stored intermediate tables."""

from __future__ import annotations

import re
import shutil
import tempfile
import uuid
from functools import lru_cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Uses the cluster's ``spark.checkpoint.dir``. Only when the session names
    none is a fresh temporary folder set, and only for a local master: executors
    elsewhere would each write to a disk of their own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise ValueError(f"spark.checkpoint.dir must name a folder that all executors of {master} share")
        configured = tempfile.mkdtemp(prefix="sirenscope-")
        spark.conf.set("spark.checkpoint.dir", configured)
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared working folder when no folder is set yet."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = work_dir(spark)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate table once and cut its lineage.

    The rows are written to the shared checkpoint folder, so every later use
    (a scalar subquery and the main query, say) reads them instead of
    recomputing them, and a lost executor does not force a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder under the working folder for one run."""
    return f"{work_dir(spark)}/sirenscope/{job}/{uuid.uuid4().hex}"



@lru_cache(1)
def ship_package(context: SparkContext) -> None:
    """Let Python workers import this package on machines where it is not installed."""
    package = Path(__file__).parent
    if package.is_dir():
        archive = Path(tempfile.mkdtemp(prefix="sirenscope-")) / package.name
        context.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))
