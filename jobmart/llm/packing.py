"""Packing token sequences into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

OPEN_BINS = 8192
ID_BYTES = 4


class OpenBins:
    """Best-fit packing with a fixed number of open bins.

    ``free`` is a bitset with bit f set when an open bin has f places left, so
    the tightest bin that still takes a piece is the lowest bit from the
    piece's length up. When every bin is open and none fits, the fullest one
    closes: it has the least to lose.
    """

    def __init__(self, capacity: int, open_bins: int):
        self.capacity, self.room = capacity, open_bins
        self.free, self.numbers, self.next = 0, [[] for _ in range(capacity + 1)], 0

    def _take(self, at_least: int) -> tuple[int, int]:
        fitting = self.free >> at_least
        left = at_least + (fitting & -fitting).bit_length() - 1
        number = self.numbers[left].pop()
        if not self.numbers[left]:
            self.free &= ~(1 << left)
        self.room += 1
        return left, number

    def place(self, length: int) -> tuple[int, int]:
        """The bin number and offset of the next piece."""
        if self.free >> length:
            left, number = self._take(length)
        else:
            left, number, self.next = self.capacity, self.next, self.next + 1
        if left > length:
            if not self.room:
                self._take(0)
            self.numbers[left - length].append(number)
            self.free |= 1 << (left - length)
            self.room -= 1
        return number, self.capacity - left


def pack_pieces(pieces: DataFrame, length_col: str, order_by: list[str], capacity: int,
                open_bins: int = OPEN_BINS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` each is packed at.

    Pieces are dealt by the hash of ``order_by`` and arrive in that order,
    which mixes lengths and gives a retried task the same bins. Each arriving
    batch is packed from its longest piece down. Each task leaves at most one
    sequence under half full. Lengths must lie between 0 and ``capacity``.
    """
    mixed = F.xxhash64(*order_by)
    dealt = pieces.drop("sequence_id", "offset").repartition(mixed).sortWithinPartitions(mixed, *order_by)
    schema = StructType(list(dealt.schema.fields)).add("sequence_id", LongType()).add("offset", LongType())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins = OpenBins(capacity, open_bins)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            batch = batch.sort_values(length_col, ascending=False, kind="stable")
            placed = np.array([bins.place(n) for n in batch[length_col].tolist()], np.int64).reshape(-1, 2)
            yield batch.assign(sequence_id=first + placed[:, 0], offset=placed[:, 1])

    return dealt.mapInPandas(pack, schema)


def token_pieces(docs: DataFrame, ids_col: str, capacity: int) -> DataFrame:
    """One row per piece of at most ``capacity`` ids: ``piece``, ``start``, ``length`` and its ``ids``.

    Only longer documents are cut. ``ids_col`` holds 32-bit ids and is
    replaced; the other columns are repeated for each piece.
    """
    size = capacity * ID_BYTES
    count = F.greatest(F.lit(1), F.ceil(F.length(ids_col) / size))
    cut = F.transform(F.sequence(F.lit(0), (count - 1).cast("int")),
                      lambda i: F.substring(F.col(ids_col), i * size + 1, F.lit(size)))
    rest = [c for c in docs.columns if c not in (ids_col, "piece", "start", "length", "ids")]
    pieces = docs.select(*rest, F.posexplode(cut).alias("piece", "ids"))
    return pieces.select(*rest, "piece", (F.col("piece").cast("bigint") * capacity).alias("start"),
                         (F.length("ids") / ID_BYTES).cast("bigint").alias("length"), "ids")
