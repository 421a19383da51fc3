"""Prefix tree of conversations and hard negatives, against plain searches."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from sirenscope.llm import conversations, negatives


def plain_tree(talks: dict[int, tuple]) -> set[tuple]:
    """Every beginning of the conversations with its members, found by going through all of them."""
    members, longer = defaultdict(list), defaultdict(list)
    for c in sorted(talks):
        for depth in range(len(talks[c]) + 1):
            members[talks[c][:depth]].append(c)
    for start in members:
        if start:
            longer[start[:-1]].append(start)
    below = {}
    for start in sorted(members, key=len, reverse=True):
        words = len(re.findall(conversations.WORD, start[-1][1])) if start else 0
        leaves = sum(below[s][0] for s in longer[start]) or 1
        below[start] = leaves, (len(members[start]) - 1) * words + sum(below[s][1] for s in longer[start])
    return {
        (own[0], len(start), members[start[:-1]][0] if start else None, len(own), len(longer[start]), *below[start],
         hashlib.sha256(",".join(str(c) for c in own if len(talks[c]) == len(start)).encode()).hexdigest())
        for start, own in members.items()
    }


@pytest.fixture(scope="module")
def talks():
    """Made-up chat turns: groups of copies, forks at every depth, one long conversation, some without turns."""
    rng = random.Random(4)
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["yes no", "a b  c", "", "日本"]))
    made = {c: tuple(say() for _ in range(rng.randint(0, 3))) for c in range(60)}
    long = tuple(say() for _ in range(90))
    made |= {c: long[: rng.choice([4, 8, 9, 40, 90])] for c in range(100, 140)}
    return made | {c: long[:8] + (say(),) * (c % 3) for c in range(70_000, 70_200)} | {-3: long[:5]}


def test_tree_equals_a_plain_one(spark, talks):
    null = lambda text: text or None
    rows = [(c, None if i == 0 else i, null(r), null(t), "x") for c, talk in talks.items() for i, (r, t) in enumerate(talk)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = conversations.prefix_tree(turns.repartition(5), ids).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_tree(talks)


def test_ids_joined_in_groups_give_the_same_digests(spark, monkeypatch):
    monkeypatch.setattr(conversations, "IDS_AT_ONCE", 7)
    ends = spark.createDataFrame([(i % 2, 5, i) for i in range(100)], "d1 long, d2 long, conv_id long")
    want = {i: hashlib.sha256(",".join(map(str, range(i, 100, 2))).encode()).hexdigest() for i in (0, 1)}
    assert {r.d1: r.ends_sha256 for r in conversations.id_digests(ends.repartition(3)).collect()} == want


def test_tree_of_nothing_and_of_silence(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.prefix_tree(none).collect() == []
    silent = spark.createDataFrame([(4,), (2,), (4,)], "conv_id long")
    assert set(map(tuple, conversations.prefix_tree(none, silent).collect())) == plain_tree({2: (), 4: ()})


def test_spanning_tree_is_shortest():
    points = np.random.default_rng(1).normal(size=(40, 3))
    tree = negatives.spanning_tree(points)
    seen = {tree[0][0]}
    for i, parent, distance in tree[1:]:
        others = [j for j in range(40) if j not in seen]
        shortest = min(np.linalg.norm(points[a] - points[b]) for a in seen for b in others)
        assert parent in seen and np.isclose(distance, shortest) and np.isclose(distance, np.linalg.norm(points[i] - points[parent]))
        seen.add(i)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_negatives_equal_a_full_ranking(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "GROUP_ROWS", 20)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 90)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(5, 6)) * 40
    points = np.round(centres[rng.integers(0, 5, 400)] + rng.normal(size=(400, 6)) * 40 * spread).astype(int)
    # A third of the rows are copies of one, and one label holds most rows.
    points[:130] = points[0]
    labels = np.where(rng.random(400) < 0.6, 1, rng.integers(0, 4, 400))
    rows = [(i, int(labels[i]), points[i].tolist(), "x") for i in range(400)]
    data = spark.createDataFrame(rows, "id long, label int, vector array<long>, score string").repartition(3)
    got = negatives.hard_negatives(data.filter("id % 10 = 0"), data, n_positives=3, n_negatives=4)
    want = set()
    for a in range(0, 400, 10):
        scores = points @ points[a]
        order = [j for j in np.lexsort([np.arange(400), -scores]) if j != a]
        for p in [j for j in order if labels[j] == labels[a]][:3]:
            fit = [j for j in order if labels[j] != labels[a] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]][:4]
            want |= {(a, int(p), rank, int(j), int(scores[p]), int(scores[j])) for rank, j in enumerate(fit, 1)}
    assert want and set(map(tuple, got.collect())) == want
    assert negatives.hard_negatives(data.limit(0), data).collect() == [] == negatives.hard_negatives(data, data.limit(0)).collect()


def test_bounds_spare_most_rows_of_clustered_vectors():
    """With anchors close to each other, few rows need their scores computed again."""
    rng = np.random.default_rng(7)
    import pyarrow as pa

    def stream(points, **more):
        columns = {"id": range(len(points)), "label": [0] * len(points), "vector": points.tolist()} | more
        table = pa.table({k: pa.array(list(v)) for k, v in columns.items()})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as out:
            out.write_table(table)
        return sink.getvalue().to_pybytes()

    anchors = np.round(1000 + rng.normal(size=(30, 8)))
    rows = np.round(rng.normal(size=(2000, 8)) * 300)
    search = negatives.Search(stream(anchors, positives=[None] * 30), 5)
    compared, keep = [], search.keep
    search.keep = lambda i, j, ids, scores: (compared.append(len(ids)), keep(i, j, ids, scores))
    search.add(stream(rows[:1000]))
    compared.clear()
    search.add(stream(rows[1000:]))
    assert sum(compared) < 0.05 * 30 * 1000
