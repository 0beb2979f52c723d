"""Small corpus tables built for the tests."""

from __future__ import annotations

import pytest

# Made-up rows with every oddity: null and empty texts, repeated rows, a null source, clashing column names.
ODD_TEXTS = [
    (1, "One two three four five six seven eight nine ten. Eleven twelve!", "a", 5),
    (1, "One two three four five six seven eight nine ten. Eleven twelve!", "a", 5),
    (2, None, "a", None),
    (3, "", "b", 1),
    (4, " \n\t ", None, 2),
    (5, "word " * 3000, None, 3),
    (6, "Ünïcode çà va 😀 日本語 don't", "b", 4),
]


@pytest.fixture
def odd_docs(spark):
    """The odd rows, with extra columns named like the operators' own results."""
    return spark.createDataFrame(ODD_TEXTS, "doc_id long, text string, source string, size int").selectExpr(
        "*", "'x' as score", "0 as shard", "'y' as kept", "1 as offset", "2 as n_replaced")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)
