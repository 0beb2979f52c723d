"""Sets of items that many rows hold together, found size by size.

A set can only be frequent if every set lacking one of its items is. The sets
of each size are therefore joined from those one smaller, and one pass over the rows counts
them: a task turns its rows into one bit row per item and counts the bits that the items of a
set have in common. Rows are neither moved nor sent to the driver. What
the driver holds are the frequent sets, whose number depends on the share asked for, not on how many rows there are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sets counted at a time, which bounds a task's memory.
SETS_AT_ONCE = 4096


def _one_larger(level: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets one item larger of which every part is in ``level``."""
    known, ends = set(level), defaultdict(list)
    for items in sorted(level):
        ends[items[:-1]].append(items[-1])
    joined = ((*start, a, b) for start, last in ends.items() for a, b in combinations(last, 2))
    return [c for c in joined if all(c[:k] + c[k + 1:] in known for k in range(len(c) - 2))]


def _frequent(rows: DataFrame, names: list[str], candidates: list[tuple[int, ...]], least: int) -> dict[tuple[int, ...], int]:
    """The candidates that at least ``least`` rows hold, with the number of these rows."""
    wanted = np.array(candidates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(wanted), np.int64)
        for batch in batches:
            lists = batch.column(0)
            item = pc.index_in(pc.list_flatten(lists), value_set=pa.array(names, lists.type.value_type))
            known = item.is_valid()
            held = np.zeros((len(names), -(-len(lists) // 64) * 64), bool)
            held[item.filter(known).to_numpy(), pc.list_parent_indices(lists).filter(known).to_numpy()] = True
            bits = np.packbits(held, axis=1).view(np.uint64)
            for at in range(0, len(wanted), SETS_AT_ONCE):
                sets = wanted[at:at + SETS_AT_ONCE]
                common = bits[sets[:, 0]]
                for k in range(1, sets.shape[1]):
                    common &= bits[sets[:, k]]
                totals[at:at + SETS_AT_ONCE] += np.bitwise_count(common).sum(axis=1, dtype=np.int64)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(totals[seen], pa.int64())], names=["at", "n"])

    counts = rows.mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n"))
    return {candidates[r["at"]]: r["n"] for r in counts.filter(F.col("n") >= least).collect()}


def frequent_sets(rows: DataFrame, items: str, least: int) -> list[tuple[list[str], int]]:
    """Every set of two or more items that at least ``least`` rows hold in their array ``items``, with the number of these rows.

    An array may repeat items. The names of a set are in code-point order.
    """
    arrays = rows.select(items)
    single = arrays.select(F.explode(F.array_distinct(items)).alias("item")).groupBy("item").count()
    names = sorted(r["item"] for r in single.filter(F.col("item").isNotNull() & (F.col("count") >= least)).collect())
    found, level = [], [(k,) for k in range(len(names))]
    while candidates := _one_larger(level):
        counts = _frequent(arrays, names, candidates, least)
        found += [([names[k] for k in items], n) for items, n in counts.items()]
        level = list(counts)
    return found
