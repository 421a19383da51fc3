"""Lines that several documents share, such as licence headers and menus, kept only where they come first."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenscope.llm.tables import table
from sirenscope.session import materialize

LEAST_CHARACTERS = 10
LEAST_DOCUMENTS = 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# ASCII white space.
BLANKS = "\t\n\x0b\f\r "


def lines_of(text: str) -> Column:
    """The lines of a text; null has one empty line, like an empty text."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """A line as it is compared: without white space around it and with A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def hashed_lines(docs: DataFrame, id_col: str, least_characters: int) -> DataFrame:
    """position and 128-bit hash (h1, h2) of each line long enough to count, by document id and text hash."""
    lines = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64("text").alias("text_hash"), F.posexplode(lines_of("text")).alias("position", "line")
    )
    keyed = lines.withColumn("line", line_key(F.col("line"))).filter(F.length("line") >= least_characters)
    return keyed.select("id", "text_hash", "position", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", least_documents: int = LEAST_DOCUMENTS, least_characters: int = LEAST_CHARACTERS
) -> DataFrame:
    """All columns of ``docs``, with ``kept_text``, ``n_lines`` (before) and ``n_dropped`` in place of any so named.

    A line found in at least ``least_documents`` documents stays only in the
    one with the smallest id, wherever it stands there; lines shorter than
    ``least_characters`` always stay. White space around a line and the case of
    A to Z make no difference. Rows that share an id are one document: they count
    once, and all of them keep what the first document keeps. Rows without an id
    don't count and keep all their lines. Null and empty texts have one empty line.

    Texts are read line by line, so a very long one needs memory for itself only.
    A line that many documents share is counted within each task first. Texts
    are moved once, to meet the positions of the lines that they lose.
    """
    lines = hashed_lines(docs, id_col, least_characters)
    if least_documents > 2:
        # With two, the smallest and the largest id tell whether there are several.
        counts = lines.select("h1", "h2", "id").distinct().groupBy("h1", "h2").agg(F.count("id").alias("n"), F.min("id").alias("first"))
        shared = counts.filter(F.col("n") >= least_documents)
    else:
        shared = lines.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    shared = materialize(shared.select("h1", "h2", "first"))
    surplus = lines.join(shared, ["h1", "h2"]).filter("id != first").groupBy("id", "text_hash").agg(F.collect_set("position").alias("surplus"))

    names = {c: f"_own_{i}" for i, c in enumerate(docs.columns)}
    own = docs.select(*[F.col(c).alias(n) for c, n in names.items()], lines_of("text").alias("lines"))
    joined = own.join(surplus, (F.col(names[id_col]) == F.col("id")) & (F.xxhash64(names["text"]) == F.col("text_hash")), "left")
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "surplus")
    text = F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    result = {
        "kept_text": F.when(F.col("surplus").isNull(), F.coalesce(names["text"], F.lit(""))).otherwise(text),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.when(F.col("surplus").isNull(), 0).otherwise(F.size("surplus")).cast("long"),
    }
    computed = joined.select(*names.values(), *[column.alias(f"_new_{name}") for name, column in result.items()])
    return computed.select(
        *[F.col(n).alias(c) for c, n in names.items() if c not in result], *[F.col(f"_new_{name}").alias(name) for name in result]
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses to earlier documents, and a digest of the text that stays."""
    kept = drop_shared_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def reference_sql() -> str:
    """What ``document_lines`` returns, stated in plain SQL."""
    return Path(__file__).with_name("document_lines.sql").read_text()
