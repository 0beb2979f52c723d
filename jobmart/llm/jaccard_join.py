"""Exact self-join of texts whose word shingles overlap by a Jaccard threshold.

Two shingle sets that are this similar differ in a bounded part of their shingles. The universe of
hashed shingles is cut into one segment more than that number, so the sets
agree on some whole segment, and sharing one is what makes two texts
candidates. The number of segments follows from the size band of both sets.

A segment with hardly any shingles is shared by chance. If two similar sets
agree only on such poor segments, counting the differences shows that after one of
them comes a segment with at most one difference. A poor segment is therefore
indexed together with its successor and with every successor that lacks one
shingle: more entries where a plain one would cost many false candidates, and
no pair is lost.

Sets that only share a passage meet in an entry too. Short sketches rule most of
them out before any set is sent.

Candidates are not compared in pairs at first. Every set is compared with the smallest
one of an entry, which connects most of what belongs together. Where an
entry's members still lie in several components, those whose sketches allow a link to another
component are compared with its smallest set, and then
with each other by what they do not share with that smallest set, which is little for
near copies, in blocks of bounded size; only new connections leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from jobmart.llm.batches import each_piece, each_value
from jobmart.llm.storage import stored
from jobmart.operators.graph import connected_components
from jobmart.operators.lookups import broadcast_if_bounded

MAX_KNOWN_WORDS = 100_000
# Most sets and differing shingles that a block of comparisons holds on either side, about.
BLOCK_SETS = 256
BLOCK_SHINGLES = 1 << 20
SKETCH_BITS = 1024
# Other meeting places of a set that are sent along with it; more of them only save work.
KNOWN_PLACES = 16

_SALTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number scrambled, one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class _WordHashes(dict):
    """64-bit hashes of words; emptied when full, which bounds its memory."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_KNOWN_WORDS:
            self.clear()
        self[word] = value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


_words = _WordHashes()


class Likeness:
    """Two texts are alike when their sets of runs of ``words`` words share at least ``threshold`` of their union.

    That is the case if and only if sets of sizes x and y have at most
    ``apart * (x + y)`` shingles in one of them alone.
    """

    def __init__(self, words: int, threshold: float):
        share = Fraction(str(threshold))
        if words < 1 or not 0 < share <= 1:
            raise ValueError(f"no likeness by runs of {words} words and a threshold of {threshold}")
        self.words, self.share, self.apart = words, share, (1 - share) / (1 + share)
        # Segments with at most this many shingles are indexed with their successor; long runs are rarely shared by chance.
        self.poor = max(0, 5 - words)
        self._factors = _mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
        self._ends: list[int] = []

    def shingle_set(self, text: bytes | None) -> np.ndarray:
        """Sorted distinct hashes of a text's runs of words; a shorter text is one run."""
        words = (text or b"").lower().split()
        hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
        if len(hashes) < self.words:
            return _mixed((hashes * self._factors[:len(hashes)]).sum(keepdims=True) + np.uint64(len(hashes)))[:len(hashes)]
        runs = sum(hashes[k:len(hashes) - self.words + 1 + k] * self._factors[k] for k in range(self.words))
        return np.unique(_mixed(runs))

    def schemes(self, size: int) -> list[tuple[int, int]]:
        """The two (scheme, number of segments) a set of this size takes part in: with its lower and upper neighbours.

        Sizes are cut into consecutive bands so that a similar set lies in the
        same band or a neighbouring one.
        """
        ends = self._ends
        while len(ends) < 2 or ends[-2] < size:
            ends.append(int((ends[-1] + 1 if ends else 1) / self.share))
        band = int(np.searchsorted(ends, size))
        return [(upper, int(2 * ends[upper] * self.apart) + 1) for upper in (band, band + 1)]

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Index entries of a set: two sets that reach the threshold have at least one in common."""
        values = _mixed(shingles + _SALTS[0])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        entries = []
        for scheme, count in self.schemes(len(shingles)):
            cuts = (np.arange(1, count) * (2.0**64 / count)).astype(np.uint64)
            at = np.concatenate([[0], np.searchsorted(shingles, cuts), [len(shingles)]])
            content = sums[at[1:]] - sums[at[:-1]]
            name = _mixed(np.arange(count, dtype=np.uint64) + np.uint64(scheme << 32))
            plain = _mixed(content ^ name)
            poor = np.diff(at) <= self.poor if count > 1 else np.zeros(1, bool)
            entries.append(plain[~poor])
            for i in np.flatnonzero(poor):
                after = (i + 1) % count
                lacking = np.concatenate([[np.uint64(0)], values[at[after]:at[after + 1]]])
                entries.append(_mixed(_mixed(plain[i] + (content[after] - lacking)) ^ _SALTS[1]))
        return np.unique(np.concatenate(entries)).view(np.int64)

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """For each part of the universe, whether the set holds an odd number of its shingles, as bits.

        Two sketches differ in no more bits than their sets differ in shingles.
        There are about as many parts as shingles; a sketch whose halves are
        combined is the one with half as many parts.
        """
        parts = max(SKETCH_BITS, 1 << (len(shingles) - 1).bit_length())
        odd = np.bincount((shingles & np.uint64(parts - 1)).astype(np.int64), minlength=parts) & 1
        return np.packbits(odd.astype(bool)).view(np.int64)

    def near(self, n_apart, sizes):
        """Whether sets are alike that differ in ``n_apart`` shingles and have ``sizes`` together; numbers, arrays or columns."""
        return self.apart.denominator * n_apart <= self.apart.numerator * sizes


INDEXED = StructType([StructField("n_shingles", LongType()), StructField("digest", BinaryType()),
                      StructField("entries", ArrayType(LongType())), StructField("sketch", ArrayType(LongType()))])


def _indexed(text: str, likeness: Likeness) -> Column:
    """Size, digest and index entries of each text's set; a task gives the entries of equal sets once."""
    @F.arrow_udf(INDEXED)
    def indexed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen: set[bytes] = set()
        for batch in each_piece(texts):
            sizes, digests, entries, sketches = [], [], [], []
            for text in each_value(batch.cast(pa.binary())):
                shingles = likeness.shingle_set(text)
                digest = blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None
                new = digest is not None and digest not in seen
                seen.add(digest)
                sizes.append(len(shingles))
                digests.append(digest)
                entries.append(likeness.signatures(shingles) if new else np.zeros(0, np.int64))
                sketches.append(likeness.sketch(shingles) if new else None)
            offsets = np.concatenate([[0], np.cumsum([len(e) for e in entries])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int64), *entries]))
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists,
                                              pa.array(sketches, pa.list_(pa.int64()))], names=[f.name for f in INDEXED])

    return indexed(text)


def _shingles(text: str, likeness: Likeness) -> Column:
    @F.arrow_udf(BinaryType())
    def shingles(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for text in each_piece(texts):
            yield pa.array([likeness.shingle_set(t).tobytes() for t in each_value(text.cast(pa.binary()))], pa.binary())

    return shingles(text)


COMPARED = StructType([StructField("n_a", LongType()), StructField("n_b", LongType()),
                       StructField("apart", ArrayType(LongType()))])


@F.arrow_udf(COMPARED)
def _compared(sets: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Sizes of two sets and the shingles that only one of them has."""
    for piece in each_piece(pa.StructArray.from_arrays(both, names=["a", "b"]) for both in sets):
        pairs = [[np.frombuffer(s, np.int64) for s in both] for both in zip(*(side.to_pylist() for side in piece.flatten()))]
        yield pa.StructArray.from_arrays(
            [pa.array([len(x) for x, _ in pairs], pa.int64()), pa.array([len(y) for _, y in pairs], pa.int64()),
             pa.array([np.setxor1d(x, y, assume_unique=True) for x, y in pairs], pa.list_(pa.int64()))],
            names=[f.name for f in COMPARED])


def compare_with_smallest(docs: DataFrame, pairs: DataFrame, likeness: Likeness, id_col: str, text_col: str) -> DataFrame:
    """The pairs (a, b) of ids with their sets' sizes, the shingles of one alone, and whether they are ``linked``."""
    needed = broadcast_if_bounded(pairs.select(F.explode(F.array("a", "b")).alias("__id")).distinct())
    sets = docs.select(F.col(id_col).alias("__id"), text_col).join(needed, "__id").select("__id", _shingles(text_col, likeness).alias("s"))
    side = lambda name: sets.select(F.col("__id").alias(name), F.col("s").alias(f"s{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return stored(both.select("a", "b", _compared("sa", "sb").alias("x")).select(
        "a", "b", "x.*", likeness.near(F.size("x.apart"), F.col("x.n_a") + F.col("x.n_b")).alias("linked")))


def connections(ids: np.ndarray, sizes: np.ndarray, components: np.ndarray, apart: list[np.ndarray],
                likeness: Likeness) -> Iterator[tuple[int, int]]:
    """Links between sets of different components, enough of them to connect what is linked.

    ``apart`` holds each set's differences from one common set, so two sets
    differ in the shingles that only one of these lists has.
    """
    lengths = np.array([len(d) for d in apart])
    owner, values = np.repeat(np.arange(len(ids)), lengths), np.concatenate(apart)
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    has = np.zeros((len(ids), column.max(initial=-1) + 1), np.float32)
    has[owner[shared], column] = 1
    components = components.copy()
    for i in range(len(ids)):
        others = np.flatnonzero(components != components[i])
        if len(others):
            differing = lengths[i] + lengths[others] - 2 * (has[others] @ has[i])
            for j in others[likeness.near(differing, sizes[i] + sizes[others])]:
                if components[j] != components[i]:
                    components[components == components[j]] = components[i]
                    yield int(ids[i]), int(ids[j])


def _cells(rows: DataFrame, split: DataFrame) -> DataFrame:
    """``rows`` of each ``a`` in ``split``, dealt to cells so that every two of them meet in one."""
    own = F.pmod(F.xxhash64("b"), F.col("blocks")).cast("int")
    return rows.join(split, "a").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"x": F.least("own", "other"), "y": F.greatest("own", "other")})


def possible_members(members: DataFrame, sketches: DataFrame, likeness: Likeness) -> DataFrame:
    """The pairs (a, b) of an entry's smallest set and another one, without sets that are like none of the entry.

    Sketches rule out a likeness for certain, and cost little to send. Most
    sets that merely share a passage are ruled out here. Sets known to be of one
    component (``of_a``, ``of_b``) need no link between them, so only likenesses to other components count.
    Two sets often meet in several entries; what is known to meet under a smaller ``a`` too is left to that one.
    """
    side = lambda name: sketches.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"s_{name}"))
    parts = F.least(F.size("s_a"), F.size("s_b"))
    differ = lambda x, y: x.bitwiseXOR(y)
    folded = lambda s: F.when(F.size(s) > parts, F.zip_with(F.slice(s, 1, parts), F.slice(s, parts + 1, parts), differ)).otherwise(F.col(s))
    bits = F.aggregate(F.zip_with(folded("s_a"), folded("s_b"), differ), F.lit(0), lambda total, n: total + F.bit_count(n))
    both = F.col("n_a") + F.col("n_b")
    # Sets of similar size have sketches of the same length or twice that.
    near = F.when(likeness.near(F.abs(F.col("n_a") - F.col("n_b")), both), likeness.near(bits, both)).otherwise(False)
    apart = F.col("of_a") != F.col("of_b")
    places = members.groupBy("b").agg(F.slice(F.sort_array(F.collect_set("a")), 1, KNOWN_PLACES).alias("places"))
    judged = stored(members.join(side("a"), "a").join(side("b").join(places, "b"), "b").select(
        "a", "b", "of_b", "n_b", "s_b", F.filter("places", lambda p: p < F.col("a")).alias("places"), (apart & near).alias("near")))
    split = judged.groupBy("a").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("near")).alias("far")).filter("n > 1 and far > 0").select(
        "a", F.ceil(F.col("n") / BLOCK_SETS).cast("int").alias("blocks"))

    def alike(cell: pa.Table) -> pa.Table:
        ids, sizes, near, components = (cell.column(c).to_numpy() for c in ("b", "n_b", "near", "of_b"))
        sketches = [np.asarray(s, np.int64).view(np.uint64) for s in cell.column("s_b").to_pylist()]
        lengths = np.array([len(s) for s in sketches])
        # Short lists are filled up with this entry's smallest set, which no list of smaller ones holds.
        places = np.full((len(ids), KNOWN_PLACES), cell.column("a")[0].as_py())
        smaller = cell.column("places").to_pylist()
        for i, known in enumerate(smaller):
            places[i, :len(known)] = known
        found = np.zeros(len(ids), bool)
        for parts in np.unique(lengths):
            # Pairs whose shorter sketch has this length.
            rows = np.flatnonzero((lengths == parts) | (lengths == 2 * parts))
            folded = np.stack([sketches[i] if lengths[i] == parts else sketches[i][:parts] ^ sketches[i][parts:] for i in rows])
            for k in np.flatnonzero(~near[rows]):
                i = rows[k]
                others = (lengths[rows] == parts) if lengths[i] > parts else np.ones(len(rows), bool)
                others &= components[rows] != components[i]
                others &= likeness.near(np.abs(sizes[rows] - sizes[i]), sizes[rows] + sizes[i])
                at = np.flatnonzero(others)
                differing = np.bitwise_count(folded[at] ^ folded[k]).sum(axis=1, dtype=np.int64)
                partners = rows[at[likeness.near(differing, sizes[rows[at]] + sizes[i])]]
                partners = partners[~np.isin(places[partners], smaller[i]).any(axis=1)]
                found[partners] = True
                found[i] |= len(partners) > 0
        return pa.table([cell.column("a").filter(pa.array(found)), pa.array(ids[found])], names=["a", "b"])

    others = _cells(judged, split).groupBy("a", "x", "y").applyInArrow(alike, "a bigint, b bigint")
    return stored(judged.filter("near").select("a", "b").union(others).distinct())


def links_across(starred: DataFrame, components: DataFrame, likeness: Likeness) -> DataFrame:
    """Links between members of one smallest set that lie in different components."""
    placed = starred.join(broadcast_if_bounded(components.withColumnRenamed("id", "b")), "b", "left").select(
        "a", "b", "n_b", "apart", F.coalesce("component", "b").alias("component"))
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum(F.size("apart")) / BLOCK_SHINGLES)).cast("int")
    split = placed.groupBy("a").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                    blocks.alias("blocks")).filter("least < most").select("a", "blocks")
    def connect(members: pa.Table) -> pa.Table:
        ids, sizes, components = (members.column(c).to_numpy() for c in ("b", "n_b", "component"))
        apart = [np.asarray(d, np.int64) for d in members.column("apart").to_pylist()]
        found = list(connections(ids, sizes, components, apart, likeness))
        return pa.table([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return _cells(placed, split).groupBy("a", "x", "y").applyInArrow(connect, "a bigint, b bigint")


def near_duplicate_components(docs: DataFrame, words: int, threshold: float, id_col: str = "doc_id",
                              text_col: str = "text") -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id it is linked with directly or through others.

    Documents are linked when their sets of runs of ``words`` words share at
    least ``threshold`` of their union. Letters A-Z count as lower case. Texts without words
    are linked with nothing. Rows repeating an id are one document. Other
    columns are left out.
    """
    likeness = Likeness(words, threshold)
    indexed = stored(docs.select(F.col(id_col).alias("id"), _indexed(text_col, likeness).alias("x")).select("id", "x.*"))
    has_entries = F.size("entries") > 0
    copies = stored(indexed.filter("digest is not null").groupBy("digest").agg(
        F.min("id").alias("first"), F.min(F.when(has_entries, F.col("id"))).alias("indexed_id"),
        F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    named = indexed.select("id", "n_shingles", "digest").join(copies, "digest", "left").select(
        "id", "n_shingles", F.coalesce("first", "id").alias("first"))

    # Equal sets stand in the index once, under their smallest id.
    distinct = indexed.filter(has_entries).join(broadcast_if_bounded(copies), "digest", "left").filter(
        F.coalesce("indexed_id", "id") == F.col("id"))
    entries = distinct.select(F.explode("entries").alias("entry"), "n_shingles", F.coalesce("first", "id").alias("id"))
    smallest = F.first("id").over(Window.partitionBy("entry").orderBy("n_shingles", "id"))
    members = stored(entries.select(smallest.alias("a"), F.col("id").alias("b")).filter("a <> b").distinct())
    # Every step below reads the sketches; their rows are narrow, those of the index are not.
    sketches = stored(distinct.select(F.coalesce("first", "id").alias("id"), "n_shingles", "sketch"))
    alone = members.select("a", "b", F.col("a").alias("of_a"), F.col("b").alias("of_b"))
    members = possible_members(alone, sketches, likeness)

    def components(links: DataFrame) -> DataFrame:
        ids = links.select(F.explode(F.array("a", "b")).alias("id"))
        return stored(connected_components(ids, links, "id", "a", "b"))

    # One comparison for each set connects most of what belongs together.
    first = members.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = compare_with_smallest(docs, first, likeness, id_col, text_col).filter("linked").select("a", "b")
    found = components(links)
    # Only entries whose sets lie in several components need more.
    component = lambda side: found.select(F.col("id").alias(side), F.col("component").alias(f"of_{side}"))
    placed = members.join(component("a"), "a", "left").join(component("b"), "b", "left").select(
        "a", "b", F.coalesce("of_a", "a").alias("of_a"), F.coalesce("of_b", "b").alias("of_b"))
    open_entries = placed.groupBy("a").agg(F.min(F.least("of_a", "of_b")).alias("least"), F.max(F.greatest("of_a", "of_b")).alias("most"))
    rest = possible_members(placed.join(open_entries.filter("least < most").select("a"), "a"), sketches, likeness)
    if not rest.isEmpty():
        starred = compare_with_smallest(docs, rest, likeness, id_col, text_col)
        links = links.union(starred.filter("linked").select("a", "b"))
        found = components(links)
        more = stored(links_across(starred, found, likeness))
        if not more.isEmpty():
            found = components(links.union(more))
    return named.join(found.withColumnRenamed("id", "first"), "first", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "first").alias("component_id"))
