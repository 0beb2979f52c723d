"""Values of a batch are read in order, a few at a time."""

from __future__ import annotations

import tracemalloc
from pathlib import Path

import pyarrow as pa

from jobmart.llm import batches, queries, tokens


def test_values_keep_their_order_and_nulls():
    values = [None if i % 7 == 0 else f"text {i}" for i in range(3 * batches.VALUES_AT_ONCE + 5)]
    assert list(batches.each_value(pa.array(values))) == values
    assert list(batches.each_value(pa.array([], pa.string()))) == []


def test_a_batch_is_not_copied_whole():
    column = pa.array(["x" * 10_000] * 2000)
    tracemalloc.start()
    longest = max(map(len, batches.each_value(column)))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert longest == 10_000 and peak < column.nbytes / 5


def test_results_as_long_as_texts_come_in_short_arrays():
    texts = [None if i % 500 == 0 else f"text {i}" for i in range(2 * batches.ROWS_AT_ONCE + 5)]
    token_ids = tokens.token_ids(queries.vocabulary_path()).func
    pieces = list(token_ids(iter([pa.array(texts), pa.array([], pa.string())])))
    assert max(map(len, pieces)) == batches.ROWS_AT_ONCE
    known = tokens.word_ids(Path(queries.vocabulary_path()).read_text())
    assert pa.concat_arrays(pieces).to_pylist() == [known.of_text(t or "") + bytes(4) for t in texts]
