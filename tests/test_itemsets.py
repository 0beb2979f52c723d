"""Frequent item sets, checked against counting every subset."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from jobmart.operators.itemsets import frequent_sets


def test_sets_of_every_size_are_counted_without_a_shuffle_of_rows(spark):
    rng = random.Random(5)
    held = [rng.sample("abcdefgh", rng.randint(0, 6)) for _ in range(300)] + [list("aceg")] * 40
    rows = spark.createDataFrame([(h + h[:1],) for h in held] + [(None,), ([None, "a"],)], "items array<string>").repartition(3)
    every = Counter(c for h in held for n in range(2, len(h) + 1) for c in combinations(sorted(h), n))
    found = frequent_sets(rows, "items", 45)
    assert {tuple(items): n for items, n in found} == {c: n for c, n in every.items() if n >= 45}
    assert max(len(items) for items, _ in found) >= 4


def test_no_rows_have_no_sets(spark):
    assert frequent_sets(spark.createDataFrame([], "items array<string>"), "items", 1) == []
