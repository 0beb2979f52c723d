"""Deterministic hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL field inside a key, so that NULL and '' differ.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: Column | str) -> Column:
    """Lower-case hex MD5 of the fields' texts joined by '-', NULL written as a sentinel.

    Booleans render as ``true``/``false`` and integers in decimal, as Spark's
    string cast does. The key is a pure function of the row, so every
    dimension and fact can compute it without a lookup.
    """
    if not columns:
        raise ValueError("surrogate_key needs at least one column")
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(SURROGATE_NULL))
        for c in columns
    ]
    return F.md5(F.concat_ws("-", *parts))
