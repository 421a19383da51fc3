"""Near duplicates and benchmark passages against brute force."""

from __future__ import annotations

import random
import re

import pyarrow.dataset as ds

from corpus_pipeline import drop_benchmark_passages, drop_near_duplicates
from sirenscope.llm import near_duplicates, passages
from sirenscope.llm.near_duplicates import group_near_duplicates
from sirenscope.llm.passages import build_index, overlap, search_index


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_all_pairs(docs, documents):
    sets = {row[0]: shingle_set(row[1]) for row in documents}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert group[13] == group[14] == 12


def test_finds_links_just_above_the_limit(spark):
    """Made-up texts and edits of them, most of which are nearly as similar as the limit asks, on either side of it."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = []
    for _ in range(150):
        words = [word() for _ in range(160)]
        edited = list(words)
        for i in rng.sample(range(0, 160, 8), rng.randint(3, 5)):
            edited[i] = word()
        texts += [" ".join(words), " ".join(edited)]
    sets = [shingle_set(t) for t in texts]
    similar = [len(sets[i] & sets[i + 1]) / len(sets[i] | sets[i + 1]) for i in range(0, 300, 2)]
    assert sum(0.75 <= s < 0.8 for s in similar) > 20 and sum(0.7 < s < 0.75 for s in similar) > 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    linked = {r.doc_id for r in group_near_duplicates(docs).collect() if r.doc_id != r.component_id}
    assert linked == {2 * k + 1 for k, s in enumerate(similar) if s >= 0.75}


def test_a_large_group_takes_two_comparisons_a_text(spark, monkeypatch):
    """Made-up edits of a text that is not among them: no text is the natural one to compare all others with."""
    rng = random.Random(3)
    base = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    texts = []
    for _ in range(80):
        words = list(base)
        for i in rng.sample(range(0, 400, 8), 4):
            words[i] = "".join(rng.choices("abcdefgh", k=5))
        texts.append(" ".join(words))
    compared, confirm = [], near_duplicates.confirm
    monkeypatch.setattr(near_duplicates, "confirm", lambda pairs, texts: compared.append(pairs.count()) or confirm(pairs, texts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert {r.component_id for r in group_near_duplicates(docs).collect()} == {0}
    assert 79 <= sum(compared) <= 160


def test_no_documents_and_no_ids(spark, no_docs):
    assert group_near_duplicates(no_docs).count() == 0
    rows = group_near_duplicates(spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a b c")], "doc_id long, text string")).collect()
    assert sorted(str(r.component_id) for r in rows) == ["3", "None", "None"]


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_passages_equal_a_scan_of_all_windows(spark, docs, documents, scratch):
    whole = plain_words(documents[3][1])
    items = [(1, " ".join(whole[5:25])), (2, "one two three"), (3, None), (4, "..."), (5, " ".join(whole[20:32])), (2, "one two three"), (None, "an")]
    windows = {}
    for item, text in items:
        words = plain_words(text)
        for i in range(max(1, len(words) - 9) if words and item is not None else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    expected = {}
    for row in documents:
        words, hit, matched = plain_words(row[1]), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    matched |= names
        expected[row[0]] = (len(words), len(hit), sorted(matched))
    found = overlap(docs, spark.createDataFrame(items, "item_id long, text string"), f"{scratch}/index").collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected
    assert expected[3][1] == 27


def test_words_in_another_order_match_within_a_distance(spark, scratch):
    rows = [(1, "x a c extra b d y"), (2, "a b c far far far far far d"), (3, "a b c"), (4, "d c b a")]
    build_index(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    item = spark.createDataFrame([(9, "a b c d")], "item_id long, text string")
    assert search_index(index, item).count() == 0
    near = search_index(index, item, slop=2).collect()
    assert sorted((r.row, r.item) for r in near) == [(0, "9"), (3, "9")]


def test_an_index_can_be_read_one_segment_at_a_time(spark, docs, scratch, monkeypatch):
    monkeypatch.setattr(passages, "SEGMENT_BYTES", 300)
    build_index(docs.coalesce(1), f"{scratch}/index")
    parts = [part.num_rows for file in ds.dataset(f"{scratch}/index").get_fragments() for part in file.row_groups]
    assert len(parts) > 5 and set(parts) == {1}


def test_no_documents_or_no_items(spark, docs, no_docs, scratch):
    items = spark.createDataFrame([(1, "an er")], "item_id long, text string")
    assert overlap(no_docs, items, f"{scratch}/a").count() == 0
    assert overlap(docs, items.limit(0), f"{scratch}/b").filter("n_hit > 0").count() == 0


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark, tmp_path):
    one, other, third = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, one), (2, one + " end"), (2, other), (2, other), (3, third), (3, None), (None, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (2, other), (3, third), (3, None), (None, third)], key=str)
    spark.createDataFrame([("x", other)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [tuple(r) for r in drop_benchmark_passages(spark, docs, str(tmp_path)).collect()]
    assert sorted(clean, key=str) == sorted((r for r in rows if r[1] != other), key=str)
