"""Small document tables with odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, key string, size long, score string"


@pytest.fixture(scope="session")
def documents():
    """Made-up documents: prose, an exact and a near copy, null, empty and very long texts, and odd characters."""
    words = random.Random(5)
    prose = lambda n: " ".join("".join(words.choice(["the", "an", "er", "ing", "to", "é"]) for _ in range(words.randint(1, 4))) for _ in range(n))
    base = prose(60)
    texts = [prose(40) for _ in range(12)] + [base, base, base.replace(base.split()[30], "Other", 1), base.upper()]
    texts += [None, "", " \n\t", "one two three", "One TWO three", "$$$ 12 !!", "<|endoftext|> it's I'LL x<|startoftext|>,", "İ Σας 日本語 é e\u0301", prose(30_000)]
    # Columns beyond doc_id, text and lang clash with names that operators use inside.
    return [(i, text, None if i % 5 == 0 else "xx" if i % 2 else "yy", "k", 7, "s") for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, documents):
    return spark.createDataFrame(documents, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
