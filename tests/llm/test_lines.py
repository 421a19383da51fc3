"""Lines shared by documents, against a plain search and against SQL."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import duckdb
import pytest

from sirenscope.llm.lines import document_lines, drop_shared_lines, reference_sql
from tests.conftest import data_root

BLANKS = "\t\n\x0b\f\r "
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts whose lines repeat within and across documents, with other case and white space."""
    rng = random.Random(2)
    pool = ["All rights reserved.", "  ALL rights reserved.\t", "Été comme hiver, toujours", "éTé comme hiver, toujours", "short", "123456789", "1234567890", "", " ", "日本語の長い行です。はい"]
    rows = [(i, "\n".join(rng.choice([*pool, f"line {rng.random()}"]) for _ in range(rng.randint(1, 9)))) for i in range(40)]
    rows += [(40, None), (41, ""), (42, "\n"), (43, "1234567890\n" * 50_000), (None, "All rights reserved.\nAll rights reserved.")]
    # Two rows of one document: it counts once, so what only they share stays.
    return rows + [(44, "only in this one\nAll rights reserved."), (44, "only in this one")]


@pytest.mark.parametrize("least", [2, 3])
def test_equals_a_plain_search(spark, texts, least):
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 10:
                holders[key(line)].add(i)
    want = []
    for i, text in texts:
        lines = (text or "").split("\n")
        stay = [x for x in lines if i is None or len(holders[key(x)]) < least or min(holders[key(x)]) == i]
        want.append((i, text, "\n".join(stay), len(lines), len(lines) - len(stay)))
    # Columns named like those that the operator uses inside.
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts], "doc_id long, text string, id int, lines string").repartition(4)
    got = drop_shared_lines(docs, least_documents=least)
    assert got.columns == ["doc_id", "text", "id", "lines", "kept_text", "n_lines", "n_dropped"]
    assert sorted(map(repr, (tuple(r) for r in got.drop("id", "lines").collect()))) == sorted(map(repr, want))
    assert drop_shared_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_equals_its_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/documents.parquet')")
    assert sorted(map(tuple, document_lines(spark, data_dir).collect())) == sorted(con.sql(reference_sql()).fetchall())


def test_main_path_needs_no_python_workers(spark, sf_small):
    plan = document_lines(spark, sf_small)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_digest_is_that_of_the_text_that_stays(spark, sf_small):
    row = document_lines(spark, sf_small).filter("n_dropped = 0").orderBy("doc_id").first()
    text = spark.read.parquet(sf_small + "/documents.parquet").filter(f"doc_id = {row.doc_id}").first().text
    assert row.kept_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
