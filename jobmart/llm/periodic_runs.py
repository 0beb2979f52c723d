"""Periodic runs of words: stretches that repeat a short sequence over and over.

Every word of a run comes back once a period, so a word that is too rare in
its stretch of text for that belongs to no run and splits the stretch. Splitting
makes more words rare, so it is repeated until nothing changes, which leaves
nothing of most texts. What survives is searched lag by lag: a run repeats every
aligned block as long as its period, so each lag compares the hashes of as
many blocks as fit, and only blocks that repeat are looked at word by word.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MIN_REPEATS = 4
MIN_LENGTH = 6
_BASE = 0x9E3779B97F4A7C15
FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def frequent_stretches(codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """The stretches (start, end) of words that all occur at least ``MIN_REPEATS`` times in their stretch."""
    at = np.flatnonzero(np.bincount(codes)[codes] >= MIN_REPEATS)
    while True:
        # A gap in the surviving positions ends a stretch.
        stretch = np.cumsum(np.diff(at, prepend=-1) > 1)
        _, word, count = np.unique(stretch * (len(codes) + 1) + codes[at], return_inverse=True, return_counts=True)
        kept = (count[word] >= MIN_REPEATS) & (np.bincount(stretch)[stretch] >= MIN_LENGTH)
        if kept.all():
            break
        at = at[kept]
    edges = np.flatnonzero(np.diff(at, prepend=-2, append=len(codes) + 1) > 1)
    for first, after in itertools.pairwise(edges.tolist()):
        yield int(at[first]), int(at[after - 1]) + 1


def _matching(codes: np.ndarray, lag: int, at: int) -> tuple[int, int]:
    """The widest stretch around ``at`` where every word equals the one ``lag`` words on; ends exclude the lag."""
    ends = []
    for step in (-1, 1):
        edge, width = at, max(lag, 16)
        while True:
            low, high = (max(0, edge - width), edge) if step < 0 else (edge, min(len(codes) - lag, edge + width))
            differ = np.flatnonzero(codes[low:high] != codes[low + lag:high + lag])
            if len(differ):
                ends.append(low + int(differ[-1]) + 1 if step < 0 else low + int(differ[0]))
                break
            edge, width = (low if step < 0 else high), width * 2
            if low == high:
                ends.append(edge)
                break
    return ends[0], ends[1]


def runs_in(codes: np.ndarray) -> dict[tuple[int, int], int]:
    """Smallest period of every run (start, end) in numbered words."""
    n, found = len(codes), {}
    covering = [(0, 1)]
    cover = np.zeros(n, np.int64)
    powers = np.full(n, _BASE, np.uint64).cumprod(dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(powers * (codes.astype(np.uint64) + np.uint64(1)), dtype=np.uint64)])
    for lag in range(1, n // MIN_REPEATS + 1):
        blocks = np.diff(sums[::lag])
        # Moving a block on by one lag multiplies its hash by the base's power.
        equal = blocks[:-1] * powers[lag - 1] == blocks[1:]
        # A run holds at least two aligned blocks in a row that equal their successors.
        done = 0
        for block in np.flatnonzero(equal[:-1] & equal[1:]).tolist():
            at = block * lag
            if at < done:
                continue
            run_end, period = covering[cover[at]]
            if lag % period == 0 and at + lag < run_end:
                # Inside a run, a multiple of its period only finds the same run again.
                done = run_end - lag
                continue
            start, end = _matching(codes, lag, at)
            done = max(end, at + 1)
            if end + lag - start >= max(MIN_LENGTH, MIN_REPEATS * lag) and (start, end + lag) not in found:
                found[start, end + lag] = lag
                cover[start:end + lag] = len(covering)
                covering.append((end + lag, lag))
    return found


def periodic_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run of a text's words as (start, length, period), ordered by start and period.

    A run is a stretch with smallest period p, at least 4 periods and 6 words
    long, which neither neighbouring word continues.
    """
    number: defaultdict = defaultdict(itertools.count().__next__)
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    if len(codes) < MIN_LENGTH:
        return []
    return sorted(((low + start, end - start, period)
                   for low, high in frequent_stretches(codes)
                   for (start, end), period in runs_in(codes[low:high]).items()), key=lambda run: (run[0], run[2]))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that any run repeats after its first period."""
    repeated = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        repeated[start + period] += 1
        repeated[start + length] -= 1
    return list(itertools.compress(words, np.cumsum(repeated[:-1]) == 0))


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its ``runs`` (start and length in words from 0, period) and the ``collapsed`` text.

    Words are runs of characters other than the space and U+0009 to U+000D;
    ``collapsed`` joins those that no run repeats by single spaces. Null and
    empty texts have no runs and an empty collapsed text. Every row is judged
    by itself, so repeated rows give equal results; other columns are left out.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for value in batch.column(1).cast(pa.binary()).to_pylist():
                words = (value or b"").split()
                runs.append(periodic_runs(words))
                collapsed.append(b" ".join(collapse(words, runs[-1]) if runs[-1] else words))
            offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
            columns = np.array([run for found in runs for run in found], np.int64).reshape(-1, 3).T
            entries = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, entries), pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=[id_col, "runs", "collapsed"])

    read = docs.select(id_col, text_col)
    return read.mapInArrow(scan, f"`{id_col}` {read.schema[0].dataType.simpleString()}, {FOUND}")
