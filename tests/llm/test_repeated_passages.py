"""Suffix sorting and passage removal against direct searches."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from jobmart.llm import repeated_passages
from jobmart.llm.repeated_passages import remove_repeated_passages
from jobmart.llm.suffix_columns import SortedSuffixes, repeated_starts


def test_suffixes_are_in_order():
    rng = random.Random(1)
    for _ in range(500):
        texts = ["".join(rng.choices("ab\0é"[:rng.randint(1, 4)], k=rng.randint(0, 12))).encode() for _ in range(rng.randint(1, 9))]
        suffixes = sorted(([b + 1 for b in t[k:]] + [0], i, k) for i, t in enumerate(texts) for k in range(len(t) + 1))
        common = [0] + [len(os.path.commonprefix([a[0][:-1], b[0][:-1]])) for a, b in zip(suffixes, suffixes[1:])]
        built = SortedSuffixes(np.frombuffer(b"".join(texts), np.uint8) + np.uint8(1), np.array([len(t) for t in texts]))
        assert built.common.tolist() == common
        length = rng.randint(1, 8)
        count = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
        twice = {(i, k) for i, t in enumerate(texts) for k in range(len(t) - length + 1) if count[t[k:k + length]] > 1}
        assert set(zip(*[a.tolist() for a in built.repeated(length, np.zeros(len(texts), bool))])) == twice
        different = list(dict.fromkeys(texts))
        copies = np.array([texts.count(t) for t in different])
        found = {(different[i], k) for i, k in zip(*[a.tolist() for a in repeated_starts(different, length, copies)])}
        assert found == {(texts[i], k) for i, k in twice}


def direct(texts, length):
    """Kept bytes and removed spans, by counting every string."""
    texts = [(t or "").encode() for t in texts]
    count = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    result = []
    for t in texts:
        gone = [False] * (len(t) + 1)
        for k in range(len(t) - length + 1):
            if count[t[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        edges = [k for k in range(len(t) + 1) if gone[k] != (k > 0 and gone[k - 1])]
        result.append((len(t), bytes(b for b, g in zip(t, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return result


@pytest.mark.parametrize("cell_bytes", [1 << 20, 3000])
def test_equals_direct_search(spark, monkeypatch, cell_bytes):
    """With small cells, the passage that most documents share is too frequent for one of them."""
    monkeypatch.setattr(repeated_passages, "CELL_BYTES", cell_bytes)
    monkeypatch.setattr(repeated_passages, "CROWDED_BYTES", cell_bytes)
    rng = random.Random(7)
    some = lambda n: "".join(rng.choices("abcdé fgh", k=n))
    passages = [some(rng.randint(150, 900)) for _ in range(6)]
    texts = [some(rng.randint(0, 500)) + rng.choice(passages)[rng.randint(0, 60):] + some(rng.randint(0, 300)) for _ in range(60)]
    texts += [some(90) + passages[0] + some(90) for _ in range(60)]
    texts += [texts[0]] * 5 + ["ab" * 700, "xyz" + "q" * 1000, "", None, some(199), some(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [(r.n_bytes, bytes(r.kept), [tuple(s) for s in r.removed]) for r in rows] == direct(texts, 200)


def test_finds_strings_that_overlap_their_own_copy(spark):
    """A text that repeats itself for little more than one string is found without any other text."""
    rng = random.Random(3)
    some = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    texts = [some(rng.randint(0, 300)) + (some(period) * 20)[:200 + period + rng.randint(-2, 60)] + some(rng.randint(0, 300))
             for period in range(1, 200, 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [(r.n_bytes, bytes(r.kept), [tuple(s) for s in r.removed]) for r in rows] == direct(texts, 200)


def test_copies_around_a_frequent_passage_are_removed(spark, monkeypatch):
    """Strings that only copies of one text share count as repeated, however many other texts share their core."""
    monkeypatch.setattr(repeated_passages, "CROWDED_BYTES", 2000)
    rng = random.Random(5)
    some = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = some(60)
    texts = [some(150) + passage + some(150) for _ in range(80)]
    texts += texts[:20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [(r.n_bytes, bytes(r.kept), [tuple(s) for s in r.removed]) for r in rows] == direct(texts, 200)


def test_odd_documents(spark, odd_docs, no_docs):
    rows = {r.doc_id: r for r in remove_repeated_passages(odd_docs, length=20).collect()}
    assert len(rows) == 6 and remove_repeated_passages(odd_docs, length=20).count() == 7
    assert bytes(rows[1].kept) == b"" and bytes(rows[5].kept) == b"" and bytes(rows[2].kept) == b""
    assert bytes(rows[6].kept).decode().startswith("Ünïcode")
    assert remove_repeated_passages(no_docs).count() == 0
