"""The corpus pipeline as a whole."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_get_long_texts_in_small_batches(spark, scratch, monkeypatch):
    spark.range(0, 100, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("text "), 40_000).alias("text")).write.parquet(f"{scratch}/documents.parquet")

    def measure(spark, docs, folder):
        return docs.mapInArrow(lambda batches: (pa.record_batch([pa.array([b.nbytes])], ["size"]) for b in batches), "size long")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("measure", measure)])
    sizes = [row.size for row in corpus_pipeline.run(spark, str(scratch)).collect()]
    assert sum(sizes) > 20_000_000 and max(sizes) < 2 * corpus_pipeline.BATCH_BYTES
