"""From raw documents to token ids: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenscope.llm.bpe import decode_documents, encode_documents, vocabulary_text
from sirenscope.llm.language import UNDETERMINED, identify_languages, train_language_model
from sirenscope.llm.near_duplicates import group_near_duplicates
from sirenscope.llm.passages import overlap
from sirenscope.llm.pseudonyms import replace_personal_data, secret_key
from sirenscope.llm.tables import ship_package, small_batches, table
from sirenscope.session import fresh_dir

# Column that tells rows apart within a stage.
ROW_KEY = "_row_key"
# Rows sent to a Python worker at once; long texts in the usual number of rows would fill its memory.
BATCH_BYTES = 4 << 20


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language: null texts and texts without letters.

    The others get the predicted language where they name none. If no document
    names its language, there is nothing to learn from and it stays null.
    """
    ship_package(spark.sparkContext)
    network = train_language_model(docs)
    if network is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, network).filter(f"lang_pred != '{UNDETERMINED}'")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Rows that share an id but not their text are different documents; of equal
    rows, one stays. Rows without an id stay.
    """
    ship_package(spark.sparkContext)
    keyed = docs.withColumn(ROW_KEY, F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text"))))
    groups = group_near_duplicates(keyed, ROW_KEY)
    surplus = groups.filter(F.col(ROW_KEY) != F.col("component_id")).select(ROW_KEY)
    # Joined and freed of repeats by the same key, so texts are moved once.
    kept = keyed.filter(F.col(ROW_KEY).isNotNull()).join(surplus, ROW_KEY, "left_anti").dropDuplicates([ROW_KEY])
    return kept.select(docs.columns).union(docs.filter(F.col("doc_id").isNull()))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, each judged by its own text."""
    keyed = docs.withColumn(ROW_KEY, F.xxhash64("text"))
    found = overlap(keyed, table(spark, sf_dir, "benchmark"), fresh_dir(spark, "positional_index"), ROW_KEY)
    return keyed.join(found.filter("n_hit > 0").select(ROW_KEY), ROW_KEY, "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms; all documents stay."""
    ship_package(spark.sparkContext)
    return replace_personal_data(docs, secret_key(spark)).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    ship_package(spark.sparkContext)
    vocabulary = vocabulary_text()
    return decode_documents(encode_documents(docs, vocabulary), vocabulary)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("personal_data", hide_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each returns."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus/{name}")
        with small_batches(spark, BATCH_BYTES):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
