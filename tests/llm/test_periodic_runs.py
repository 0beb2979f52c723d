"""Periodic runs against a direct search of all stretches of small texts."""

from __future__ import annotations

import random
import time

from jobmart.llm.periodic_runs import collapse, find_periodic_runs, periodic_runs


def direct(words):
    """All runs by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)
            start = max(end - period, start) + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_equals_direct_search():
    rng = random.Random(5)
    n_runs = 0
    for _ in range(4000):
        words = []
        while len(words) < rng.randint(0, 70):
            unit = [rng.choice("abcd") for _ in range(rng.randint(1, 6))]
            words += unit * rng.randint(1, 7) + unit[:rng.randint(0, len(unit))]
        assert periodic_runs(words) == direct(words)
        n_runs += len(direct(words))
    assert n_runs > 3000


def test_long_texts_end_soon():
    began = time.monotonic()
    assert periodic_runs(["a"] * 300_000) == [(0, 300_000, 1)]
    assert periodic_runs([str(k * k % 7919) for k in range(300_000)]) == [(0, 300_000, 7919)]
    assert time.monotonic() - began < 30


def test_documents(spark, odd_docs, no_docs):
    rows = find_periodic_runs(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    of = {r.doc_id: r for r in rows}
    assert [tuple(r) for r in of[5].runs] == [(0, 3000, 1)] and of[5].collapsed == "word"
    assert of[1].runs == [] and of[1].collapsed.endswith("Eleven twelve!")
    assert [of[k].collapsed for k in (2, 3, 4)] == ["", "", ""]
    assert of[6].collapsed == "Ünïcode çà va 😀 日本語 don't"
    assert find_periodic_runs(no_docs).count() == 0


def test_overlapping_runs_keep_their_first_periods():
    words = "x a b a b a b a b b b b b b y".split()
    runs = periodic_runs(words)
    assert runs == [(1, 8, 2), (8, 6, 1)]
    assert collapse(words, runs) == ["x", "a", "b", "y"]
