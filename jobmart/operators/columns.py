"""Projection, nulling, stamping and typing operators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions.grammar import is_valid_double_text, is_valid_timestamp_text
from jobmart.functions.text import MISSING_TOKENS, null_if_missing


def conform_columns(df: DataFrame, columns: Sequence[str], dtype: str = "string") -> DataFrame:
    """Select ``columns`` by name in that order; extras are dropped, missing ones are NULL."""
    present = set(df.columns)
    return df.select(
        *[F.col(c) if c in present else F.lit(None).cast(dtype).alias(c) for c in columns]
    )


def missing_to_null(
    df: DataFrame, columns: Iterable[str] | None = None, tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace empty text and missing-value tokens by NULL in the given string columns."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string"
    }
    return df.select(
        *[null_if_missing(c, tokens).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def stamp_ingestion(
    df: DataFrame, at: dt.datetime | str | None = None, name: str = "ingestion_date"
) -> DataFrame:
    """Add one load time to every row as a zoneless timestamp literal.

    ``at`` defaults to the current time once per call, so all rows of a load
    carry the same value and a re-run with the same ``at`` is reproducible.
    """
    if at is None:
        at = dt.datetime.now().replace(microsecond=0)
    text = at.isoformat(sep=" ") if isinstance(at, dt.datetime) else str(at)
    return df.withColumn(name, F.lit(text).cast("timestamp_ntz"))


def drop_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows lacking a value in any of ``columns``."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.filter(cond)


def _cast(df: DataFrame, columns: Iterable[str], to: str, is_valid: Callable[[Column], Column],
          empty_to_null: bool = False, guard: Column | None = None) -> DataFrame:
    targets = set(columns)

    def expr(c: str):
        src = F.nullif(F.col(c), F.lit("")) if empty_to_null else F.col(c)
        # Spark's own cast accepts more, such as a year alone, "12f" or a time zone that it drops.
        refused = F.raise_error(F.concat(F.lit(f"{c} is not a valid {to}: "), src)).cast(to)
        typed = F.when(src.isNull() | is_valid(src), src.cast(to)).otherwise(refused)
        # Catalyst may evaluate a pushed-down predicate on the cast before an
        # earlier filter; the guard keeps the cast from ever seeing rows the
        # caller has filtered out.
        return (typed if guard is None else F.when(guard, typed)).alias(c)

    return df.select(*[expr(c) if c in targets else F.col(c) for c in df.columns])


def cast_booleans(df: DataFrame, columns: Iterable[str], guard: Column | None = None) -> DataFrame:
    """``true`` or ``false`` in any case to boolean: other text fails the job.

    With ``guard``, only rows where it holds are cast (the others give NULL).
    """
    return _cast(df, columns, "boolean", lambda c: F.lower(c).isin("true", "false"), guard=guard)


def cast_timestamps(df: DataFrame, columns: Iterable[str], guard: Column | None = None) -> DataFrame:
    """A date with an optional time to zoneless timestamp: other text fails the job."""
    return _cast(df, columns, "timestamp_ntz", is_valid_timestamp_text, guard=guard)


def cast_doubles(df: DataFrame, columns: Iterable[str], guard: Column | None = None) -> DataFrame:
    """Empty text to NULL, decimal text to double: other text fails the job."""
    return _cast(df, columns, "double", is_valid_double_text, empty_to_null=True, guard=guard)
