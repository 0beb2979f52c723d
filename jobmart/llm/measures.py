"""Counts describing a text's form, from one pass over its bytes.

Words are runs of characters other than the space and U+0009 to U+000D.
Counts are exact over the whole text; a null text counts as an empty one.
"""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from jobmart.llm.batches import each_value

REPEAT_WINDOW = 8

_SPACES = [9, 10, 11, 12, 13, 32]
_SYMBOLS = list(b"#*$%&|<>")
_FIELDS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
           "n_echo_words", "n_distinct_words", "n_capitals", "n_digits", "n_exclamations", "n_stops")
MEASURES_TYPE = StructType([StructField(name, LongType()) for name in _FIELDS])


def repeated_words(codes: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words lying in a run of ``window`` (a power of two) words that occurs at least twice.

    Runs are compared exactly: runs of 2, 4 and 8 words get equal ranks if
    and only if both of their halves have equal ranks.
    """
    if len(codes) <= window:
        return 0
    rank, step = codes, 1
    while step < window:
        distinct, ranked = np.unique(rank[:-step] * (len(codes) + 1) + rank[step:], return_inverse=True)
        if len(distinct) == len(ranked):
            return 0
        rank, step = ranked, step * 2
    starts = np.flatnonzero(np.bincount(rank)[rank] > 1)
    edges = np.zeros(len(codes) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: bytes | None) -> tuple[int, ...]:
    """The counts of one UTF-8 text, in the order of ``MEASURES_TYPE``."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    of_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    number: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    return (
        len(words),
        len(text) - int(of_byte[0x80:0xC0].sum()) - int(of_byte[_SPACES].sum()),
        int(of_byte[_SYMBOLS].sum()),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(codes),
        int(np.count_nonzero(codes[1:] == codes[:-1])),
        len(number),
        int(of_byte[65:91].sum()),
        int(of_byte[48:58].sum()),
        int(of_byte[33]),
        int(of_byte[44] + of_byte[46]),
    )


@arrow_udf(MEASURES_TYPE)
def text_measures(text: pa.Array) -> pa.Array:
    """Column function: the counts of each text as one struct."""
    rows = np.array([measure(t) for t in each_value(text.cast(pa.binary()))], np.int64).reshape(-1, len(_FIELDS))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], names=list(_FIELDS))
