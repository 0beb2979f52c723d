"""Working on Arrow batches of long texts without a second copy of the whole batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa

# So many values are Python objects at a time.
VALUES_AT_ONCE = 64
# So many rows are answered at a time where answers are as long as texts.
ROWS_AT_ONCE = 512


def each_value(column: pa.Array) -> Iterator[Any]:
    """The column's values in order, as Python objects that are made a few at a time.

    What earlier batches left unused in Arrow's memory pool goes back to the system first.
    """
    pa.default_memory_pool().release_unused()
    for start in range(0, len(column), VALUES_AT_ONCE):
        yield from column.slice(start, VALUES_AT_ONCE).to_pylist()


def each_piece(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """The batches' values in order, cut into short arrays.

    A function that returns one array for each of them never holds the
    results of a whole batch, and Spark receives them in short batches too.
    """
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)
