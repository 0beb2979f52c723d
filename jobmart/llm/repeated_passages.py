"""Removing passages that stand anywhere else in the corpus, byte for byte.

Wherever ``length`` bytes start that also start elsewhere, all of them go. The
places where such strings can start are found by suffix sorting, which needs
equal strings to meet: every string of ``length`` bytes contains a core,
the one of its shorter runs of bytes with the smallest hash, and equal strings have equal
cores. Neighbouring strings mostly share their core and travel together as one
segment. Only segments whose core occurs twice, in two segments or in one that repeats itself, are read again; equal ones are
sorted once, with the number of their copies, in cells of bounded size. A core with more
segments than a cell holds is replaced by the whole strings around it, so that
no cell grows with the number of pages made from one template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm import suffix_columns
from jobmart.llm.storage import stored
from jobmart.operators.lookups import broadcast_if_bounded

LENGTH = 200
CORE = 50
# Bytes of distinct segments that one task sorts at a time, about.
CELL_BYTES = 1 << 16
# Bytes of distinct segments with one core from which on they are split.
CROWDED_BYTES = 1 << 20
# Starts that are hashed at a time, which bounds the memory for long texts.
CHUNK = 1 << 18
# More than the bytes of any segment: a segment's number and a place in it make one number.
PLACES = 1 << 12
_BASE = 0x9E3779B97F4A7C15
SEGMENTS = "struct<core: array<bigint>, content: array<bigint>, start: array<int>, n: array<int>, looped: array<int>>"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number scrambled, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Segmenter:
    """Cuts the places where strings of ``length`` bytes start into segments with a common core."""

    def __init__(self, length: int, core: int):
        self.length, self.core, self.width = length, core, length - core + 1
        powers = lambda base: np.full(CHUNK + length, base, np.uint64).cumprod(dtype=np.uint64)
        self.powers, self.inverse = powers(_BASE), powers(pow(_BASE, -1, 1 << 64))

    def of_text(self, text: bytes) -> np.ndarray:
        """Per segment: hash of its core, hash of its content, first start, number of starts, and 1 if it can repeat itself."""
        last = len(text) - self.length + 1
        parts = [self._of_chunk(text[at:at + CHUNK + self.length - 1], at) for at in range(0, last, CHUNK)]
        return np.concatenate(parts, axis=1) if parts else np.zeros((5, 0), np.int64)

    def _of_chunk(self, text: bytes, offset: int) -> np.ndarray:
        values = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self.powers[:len(values)], dtype=np.uint64)])
        runs = least = _mixed((sums[self.core:] - sums[:-self.core]) * self.inverse[:len(sums) - self.core])
        span = 1
        while span * 2 <= self.width:
            least, span = np.minimum(least[:-span], least[span:]), span * 2
        least = np.minimum(least[:len(text) - self.length + 1], least[self.width - span:])
        edges = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1, [len(least)]])
        # A text that repeats itself can keep one core for long.
        steps = [np.arange(a, b, self.width) for a, b in zip(edges[:-1], edges[1:])] if np.diff(edges).max() > self.width else [edges[:-1]]
        start = np.concatenate(steps)
        n = np.diff(start, append=len(least))
        content = _mixed((sums[start + n + self.length - 1] - sums[start]) * self.inverse[start] + n.astype(np.uint64))
        return np.stack([least[start].view(np.int64), content.view(np.int64), start + offset, n, self._looped(runs, least, start)])

    def _looped(self, runs: np.ndarray, least: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Which segments may hold one string twice.

        Such a segment repeats itself, so its core begins a string in it and, further on, ends one.
        """
        segment = lambda at: np.searchsorted(start, at, side="right") - 1
        begins = np.flatnonzero(runs[:len(least)] == least)
        ends = np.flatnonzero(runs[self.width - 1:self.width - 1 + len(least)] == least)
        first, last = np.full(len(start), len(runs)), np.full(len(start), -1)
        # Of several places in one segment, the one assigned last stays.
        first[segment(begins[::-1])] = begins[::-1]
        last[segment(ends)] = ends + self.width - 1
        return (first < last).astype(np.int64)


def _segments(text: Column | str, length: int, core: int) -> Column:
    segmenter: list[Segmenter] = []

    @F.arrow_udf(SEGMENTS)
    def segments(text: pa.Array) -> pa.Array:
        if not segmenter:
            segmenter.append(Segmenter(length, core))
        found = [segmenter[0].of_text(t or b"") for t in text.cast(pa.binary()).to_pylist()]
        offsets = pa.array(np.cumsum([0, *[f.shape[1] for f in found]]), pa.int32())
        columns = np.concatenate(found, axis=1) if found else np.zeros((5, 0), np.int64)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(c, t)) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))],
            names=["core", "content", "start", "n", "looped"])

    return segments(text)


def _listed(found: str) -> Column:
    """The segments of one text as rows."""
    return F.inline(F.arrays_zip(*[F.col(f"{found}.{c}").alias(c) for c in ("core", "content", "start", "n", "looped")]))


def _occurring_twice(segments: DataFrame) -> DataFrame:
    """The segments whose core stands in several places, counting every copy."""
    cores = segments.groupBy("core").agg(F.sum(F.col("copies") + F.col("looped")).alias("places")).filter("places > 1").select("core")
    return segments.join(cores, "core")


def _with_bytes(texts: DataFrame, segments: DataFrame, length: int) -> DataFrame:
    """``segments`` with their ``bytes``; each different text is read once."""
    wanted = segments.groupBy("text_id").agg(F.collect_list(F.struct(*[c for c in segments.columns if c != "text_id"])).alias("__all"))
    ids = broadcast_if_bounded(segments.select("text_id").distinct())
    one = texts.join(ids, "text_id", "left_semi").groupBy("text_id").agg(F.any_value("text").alias("text"))
    return one.join(wanted, "text_id").select("text_id", "text", F.explode("__all").alias("s")).select(
        "text_id", "s.*", F.substring(F.col("text").cast("binary"), F.col("s.start") + 1, F.col("s.n") + (length - 1)).alias("bytes"))


def _split_crowded(texts: DataFrame, segments: DataFrame, length: int) -> DataFrame:
    """``segments`` where those of a core too frequent for one cell are replaced by one segment for each start."""
    bytes_of = F.sum(F.col("n") + (length - 1))
    crowded = stored(segments.select("core", "content", "n").distinct().groupBy("core").agg(bytes_of.alias("bytes")).filter(
        F.col("bytes") > CROWDED_BYTES).select("core"))
    if crowded.isEmpty():
        return segments
    wide = _with_bytes(texts, segments.join(crowded, "core").groupBy("text_id", "start", "n").agg(
        F.sum("copies").alias("copies")), length)
    single = wide.select("text_id", "copies", F.col("start").alias("at"), _segments("bytes", length, length).alias("found")).select(
        "text_id", "copies", "at", _listed("found")).select(
        "core", "text_id", "copies", "content", (F.col("at") + F.col("start")).alias("start"), "n", "looped")
    return stored(segments.join(crowded, "core", "left_anti").unionByName(_occurring_twice(single)))


def repeated_starts(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per different text (``text_id``): ``spans`` of bytes whose strings of ``length`` bytes stand elsewhere too."""
    marked = stored(texts.select("text_id", _segments("text", length, min(CORE, length)).alias("found")))
    segments = _split_crowded(texts, stored(_occurring_twice(marked.select("text_id", F.lit(1).cast("bigint").alias("copies"), _listed("found")))), length)
    alike = stored(segments.groupBy("core", "content").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("text_id", "start", "n")).alias("one")).select("core", "content", "copies", "one.*"))
    total = alike.agg(F.sum(F.col("n") + (length - 1))).first()[0] or 0
    cell = F.pmod(F.xxhash64("core"), F.lit(1 + total // CELL_BYTES))

    def sort(cell: pa.Table) -> pa.Table:
        held = cell.column("bytes").to_pylist()
        text, start = suffix_columns.repeated_starts(held, length, cell.column("copies").to_numpy())
        places = np.sort(text * PLACES + start)
        first = places[np.diff(places, prepend=-2) != 1]
        end = places[np.diff(places, append=-2) != 1] % (PLACES) + length
        rows = first // (PLACES)
        return pa.table([cell.column("core").take(rows), cell.column("content").take(rows),
                         pa.array(first % (PLACES), pa.int64()), pa.array(end, pa.int64())], names=["core", "content", "low", "high"])

    found = _with_bytes(texts, alike, length).select(cell.alias("cell"), "core", "content", "copies", "bytes").groupBy("cell").applyInArrow(
        sort, "core bigint, content bigint, low bigint, high bigint")
    return segments.join(found, ["core", "content"]).groupBy("text_id").agg(
        F.collect_set(F.struct((F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high")).alias("end"))).alias("spans"))


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``kept`` bytes, ``n_bytes`` before, and the maximal ``removed`` spans (start, end).

    A byte goes if it lies in ``length`` bytes of UTF-8 text that start
    anywhere else too, in the same document or another one; every copy goes. What
    is kept can therefore begin or end inside a character. Null texts count as
    empty, shorter ones stay whole, repeated rows are copies of each other, and other
    columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.md5(text)).alias("text_id"))
    spans = stored(repeated_starts(rows.select("text_id", "text"), length))
    placed = rows.join(broadcast_if_bounded(spans), "text_id", "left").select("id", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for text, spans in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                merged: list[dict] = []
                for span in sorted(spans or [], key=lambda s: s["start"]):
                    if merged and span["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(span)
                edges = [0, *[edge for span in merged for edge in (span["start"], span["end"])], len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                sizes.append(len(text))
                removed.append(merged)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], names=["id", "n_bytes", "kept", "removed"])

    kind = rows.schema["id"].dataType.simpleString()
    return placed.mapInArrow(cut, f"id {kind}, n_bytes bigint, kept binary, removed array<struct<start: bigint, end: bigint>>"
                             ).withColumnRenamed("id", id_col)
