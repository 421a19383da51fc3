"""Language model against a plain one, and held-out accuracy of the learnt classifiers."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import identify_language
from sirenscope.llm.katz import PARTS, TURING, Discount, add_up, back_off, score_texts, squeeze
from sirenscope.llm.language import MOST_LANGUAGES, byte_windows, document_languages, identify_languages, train_language_model
from sirenscope.llm.quality import document_quality, score_quality, train_quality_model


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_a_plain_model_whose_probabilities_add_up_to_one(spark, order):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefghij", range(1, 11), k=rng.randint(0, 30))) for _ in range(60)] + ["a new b", "new new", "b", None]
    split = [t.split() + [""] if t else [""] for t in texts]
    grams = {n: Counter() for n in range(1, order + 1)}
    # A word's history starts with the end before its text.
    history = lambda tokens, i: ("", *tokens[:i])[-(order - 1) :]
    for tokens in split[:50]:
        for i, word in enumerate(tokens):
            before = history(tokens, i)
            for n in range(len(before) + 1):
                grams[n + 1][*before[len(before) - n :], word] += 1
    words = {w for w, in grams[1]}
    total = sum(grams[1].values())
    real = {
        n: Discount([sum(c.values()), len(c), *(sum(m == k for m in c.values()) for k in range(1, TURING + 2))]) for n, c in grams.items()
    }
    share = lambda gram, whole: float(real[len(gram)](np.array([grams[len(gram)][gram]]))[0]) / whole
    unknown = 1 - sum(share((w,), total) for w in words)

    @cache
    def chances(before):
        """Probability of every word, and of the unknown one, after these words."""
        if not before:
            return {w: share((w,), total) for w in words} | {"new": unknown}
        lower = chances(before[1:])
        if not grams[len(before)][before]:
            return lower
        seen = {w: share((*before, w), grams[len(before)][before]) for w in words if grams[len(before) + 1][*before, w]}
        left = (1 - sum(seen.values())) / (1 - sum(lower[w] for w in seen))
        return {w: seen.get(w) or left * p for w, p in lower.items()}

    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in score_texts(docs, F.col("doc_id") < 50, order=order).collect():
        tokens = split[row.doc_id]
        found = [chances(history(tokens, i)) for i in range(len(tokens))]
        assert all(math.isclose(sum(f.values()), 1) for f in found)
        assert math.isclose(row.score, sum(math.log10(f[w]) for f, w in zip(found, tokens)), rel_tol=1e-9)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in words for w in tokens), total)


@pytest.mark.parametrize("train", [True, False])
def test_scores_of_odd_texts_are_finite(docs, train):
    rows = score_texts(docs, F.lit(train)).collect()
    assert len(rows) == docs.count() and all(math.isfinite(r.score) and r.score <= 0 for r in rows)
    assert all((r.n_known == r.n_tokens) == train for r in rows)


def test_a_bucket_answers_each_block_in_one_row_however_many_texts_ask():
    texts = np.arange(50)
    values = {"hashes": [3, 4], "lost": [0.25, 0.125], "lower": [0.25, 0.25], "asked": [50, 50], "texts": [*texts, *texts]}
    packed = {name: squeeze(np.array(values[name], kind)) for name, kind in PARTS}
    answers = back_off(pa.Table.from_pylist([{"block": 1} | packed, {"block": 2} | packed]))
    assert answers.column("block").to_pylist() == [1, 2]
    found = add_up(answers.slice(0, 1))
    assert found.column("row").to_pylist() == texts.tolist()
    # Both blocks' shares are summed: log10(0.5 / 0.5) and log10(0.25 / 0.5).
    assert np.allclose(found.column("backoff"), math.log10(0.5))


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held_out = document_languages(spark, folder).filter("held_out").join(truth, "doc_id")
    assert held_out.filter("lang_pred = lang").count() >= 0.98 * held_out.count()


def test_languages_with_many_copies_are_learnt(spark):
    few = spark.createDataFrame([("der Hund und die Katze", "de"), ("el perro y el gato", "es")], "text string, lang string")
    copies = spark.range(200_000).selectExpr("'the dog and the cat' as text", "'en' as lang")
    alone, mixed = train_language_model(copies), train_language_model(few.union(copies))
    assert alone.languages == ["en"] and mixed.languages == ["de", "en", "es"]
    assert identify_languages(copies.limit(1), mixed).first().lang_pred == "en"


def test_quality_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    good, bad = [r.score for r in rows if r.quality == 1], [r.score for r in rows if r.quality == 0]
    assert np.mean([a > b for a in good for b in bad]) >= 0.95


def test_odd_texts_and_empty_tables(docs, no_docs):
    rows = identify_languages(docs, train_language_model(docs)).collect()
    undetermined = {r.doc_id for r in rows if r.lang_pred == "und"}
    assert undetermined == {16, 17, 18, 21} and all(0 <= r.score <= 1 for r in rows)
    assert train_language_model(no_docs) is None and identify_languages(docs, None).filter("lang_pred != 'und'").count() == 0
    machine = train_quality_model(docs, no_docs.withColumn("quality", F.lit(1)))
    assert {round(r.score, 1) for r in score_quality(docs, machine).collect()} == {0.5}


def test_rare_languages_beyond_the_limit_are_not_learnt(spark):
    rows = spark.range(60).selectExpr("concat('word ', char(97 + id % 26), ' text') as text", "if(id < 40, 'common', concat('rare', id)) as lang")
    assert train_language_model(rows, most_languages=2).languages == ["common", "rare40"]
    labels = spark.range(2_000).selectExpr("concat('text ', id) as text", "concat('label', id) as lang")
    assert len(train_language_model(labels).languages) == MOST_LANGUAGES


def test_pipeline_names_missing_languages_and_drops_texts_without_letters(spark):
    columns = "doc_id long, text string, lang string"
    docs = spark.createDataFrame([(1, "the dog and the cat", "en"), (2, "the cat and the dog", None), (3, "12", "en"), (4, None, None)], columns)
    found = identify_language(spark, docs, "")
    assert found.columns == docs.columns and {(r.doc_id, r.lang) for r in found.collect()} == {(1, "en"), (2, "en")}
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in identify_language(spark, unnamed, "").collect()} == {1, 2}


def test_cutting_windows_takes_little_memory():
    """Windows take no more than a few times the memory of the texts they are cut from."""
    texts = pa.array(["Some made-up words. " * 50, "", None, "\u00c9t\u00e9"] * 1000)
    tracemalloc.start()
    try:
        windows, starts = byte_windows(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 4 * texts.nbytes
    assert starts[:5].tolist() == [0, 4, 4, 4, 5]
    assert windows[:4].tobytes().rstrip(b"\0").decode() == "some made-up words. " * 50
    assert windows[4].tobytes().rstrip(b"\0").decode() == "\u00e9t\u00e9"
