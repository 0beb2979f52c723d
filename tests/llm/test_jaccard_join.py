import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np

from corpus_pipeline import drop_near_duplicates
from jobmart.llm import jaccard_join
from jobmart.llm.jaccard_join import near_duplicate_components


def by_hand(rows, n=3, percent=90):
    """Every pair compared on its real shingles, and the links followed."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    near = defaultdict(set)
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            near[a].add(b)
            near[b].add(a)
    result = {}
    for doc_id in sorted(sets):
        if doc_id not in result:
            reached, todo = {doc_id}, [doc_id]
            while todo:
                new = near[todo.pop()] - reached
                reached |= new
                todo += new
            result |= dict.fromkeys(reached, doc_id)
    return {(i, len(sets[i]), result[i]) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at, kind = int(rng.integers(0, len(words))), int(rng.integers(0, 3))
        words[at:at + (kind != 0)] = [] if kind == 1 and len(words) > 1 else [f"e{rng.integers(0, 50)}"]
    return words


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for words, percent in ((3, 90), (5, 80)):
        found = near_duplicate_components(docs, words, percent / 100)
        assert {tuple(r) for r in found.collect()} == by_hand(rows, words, percent)


def test_edited_copies_of_many_sizes(spark):
    rng, texts = np.random.default_rng(7), []
    for size in (1, 2, 3, 8, 9, 10, 11, 12, 13, 20, 21, 22, 40, 80, 200):
        for base in range(3):
            words = [f"s{size}b{base}w{k}" for k in range(size)]
            texts += [" ".join(edited(rng, words, int(rng.integers(0, size // 30 + 2)))) for _ in range(5)]
    check(spark, list(enumerate(texts)))


def test_a_group_of_near_copies_that_are_partly_linked(spark):
    rng = np.random.default_rng(8)
    words = [f"w{k}" for k in range(120)]
    texts = [" ".join(edited(rng, words, int(rng.integers(0, 9)))[:int(rng.integers(100, 130))]) for _ in range(300)]
    check(spark, list(enumerate(texts)))


def test_exact_copies_in_many_tasks(spark):
    rng = np.random.default_rng(9)
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(edited(rng, words, k % 4)) for k in range(12)] + ["quite another text of its own"]
    rows = [(100 - k, texts[k % len(texts)]) for k in range(60)]
    check(spark, rows)


def test_the_corpus_loses_copies_that_share_80_percent_of_five_word_runs(spark):
    words = [f"w{k}" for k in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:50], "other", *words[51:]])),
            (3, " ".join([*words[:30], "other", *words[31:70], "more", *words[71:]]))]
    docs = spark.createDataFrame(rows[::2], "doc_id long, text string")
    assert [r.component_id for r in near_duplicate_components(docs, 3, 0.9).orderBy("doc_id").collect()] == [1, 3]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()] == [1]


def test_odd_rows(odd_docs, no_docs):
    rows = {r.doc_id: tuple(r) for r in near_duplicate_components(odd_docs, 3, 0.9).collect()}
    assert rows[1] == (1, 10, 1) and rows[5] == (5, 1, 5)
    assert [rows[k] for k in (2, 3, 4)] == [(2, 0, 2), (3, 0, 3), (4, 0, 4)]
    assert near_duplicate_components(no_docs, 3, 0.9).count() == 0


def test_long_texts_of_every_length_are_linked(spark):
    """Sets around the sizes at which sketches get longer."""
    rng = random.Random(11)
    texts = []
    for size in (900, 1020, 1100, 2040, 2100, 4500):
        words = [str(rng.randrange(10**6)) for _ in range(size)]
        texts += [" ".join(words), " ".join(words[:-size // 12]), " ".join(words[size // 3:]), " ".join(words + ["x"] * 1 + words[:40])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicate_components(docs, 5, 0.8).collect()}
    assert found == {k: k if k % 4 == 2 else k - k % 4 for k in range(len(texts))}


def test_sketches_are_joined_with_their_copies_once(spark, monkeypatch):
    read, compare = [], jaccard_join.possible_members
    monkeypatch.setattr(jaccard_join, "possible_members", lambda members, sketches, likeness: read.append(sketches) or compare(
        members, sketches, likeness))
    words = [f"w{k}" for k in range(40)]
    docs = spark.createDataFrame([(k, " ".join(words[k // 2:])) for k in range(6)], "doc_id long, text string")
    near_duplicate_components(docs, 3, 0.9).collect()
    assert read and not any("Join" in s._jdf.queryExecution().optimizedPlan().toString() for s in read)
