"""Dimension lookups and key attachment joins.

Small reference sides are broadcast only after their size is checked; beyond
the bound the join stays a shuffle join, which adaptive execution may still
turn into a broadcast (or split for skew) from runtime statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.keys import surrogate_key
from jobmart.functions.text import PLACEHOLDER_LABEL, is_placeholder_name, normalize_name

# Largest number of rows a dimension may have to be broadcast explicitly.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even
    when the side turns out to be large.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_company(jobs: DataFrame, dim: DataFrame, name_col: str = "company_name",
                   dim_name: str = "company_name", key: str = "company_id") -> DataFrame:
    """Left join on the normalised company name; placeholders other than the bucket miss."""
    d = dim.select(F.col(dim_name).alias("__company_name"), F.col(key))
    return jobs.join(d, normalize_name(F.col(name_col)) == F.col("__company_name"), "left").drop(
        "__company_name"
    )


def company_ids_in_place(jobs: DataFrame, dim: DataFrame, name_col: str = "company_name",
                         key: str = "company_id") -> DataFrame:
    """The result of :func:`lookup_company` when ``dim`` was built from these same rows.

    A company dimension built from ``jobs`` holds the normalised name of
    every non-placeholder row, and the placeholder bucket whenever any row is
    a placeholder. So:

    * a non-placeholder name's key is the key of its normalised name;
    * a name normalising to exactly the bucket label gets the bucket's key;
    * other placeholders (NULL, names mentioning the placeholder words) match
      no dimension row and get NULL;
    * an empty name normalises to ``''``, which only a name of spaces (not a
      placeholder) puts in the dimension: those rows look it up in the at
      most one dimension row named ``''`` (names are unique in the dimension).

    The fact therefore needs no shuffle join on company, and a company
    holding a large share of all postings creates no skewed partition.
    """
    name = F.col(name_col)
    normalized = normalize_name(name)
    derived = F.when(~is_placeholder_name(name) | (normalized == F.lit(PLACEHOLDER_LABEL)),
                     surrogate_key(normalized))
    blank = dim.filter(F.col("company_name") == F.lit("")).select(F.col(key).alias("__blank_id"),
                                                                  F.col("company_name").alias("__blank"))
    joined = jobs.join(F.broadcast(blank), (name == F.lit("")) & (normalized == F.col("__blank")), "left")
    return joined.withColumn(key, F.coalesce(derived, F.col("__blank_id"))).drop("__blank_id", "__blank")


def lookup_location(jobs: DataFrame, dim: DataFrame, location_col: str = "job_location",
                    key: str = "location_id") -> DataFrame:
    """Left join on the exact location string."""
    d = dim.select(F.col("job_location").alias("__job_location"), F.col(key))
    return jobs.join(d, F.col(location_col) == F.col("__job_location"), "left").drop("__job_location")


def lookup_job_type(jobs: DataFrame, dim: DataFrame, pairs: Sequence[tuple[str, str]],
                    key: str = "job_type_id", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left join on several attributes with ``=``: a NULL attribute never matches.

    ``pairs`` lists (fact column, dimension column). The junk dimension is
    broadcast when its checked size allows.
    """
    renamed = dim.select(*[F.col(d).alias(f"__{d}") for _, d in pairs], F.col(key))
    cond = None
    for f_col, d_col in pairs:
        c = F.col(f_col) == F.col(f"__{d_col}")
        cond = c if cond is None else cond & c
    out = jobs.join(broadcast_if_bounded(renamed, max_rows), cond, "left")
    return out.drop(*[f"__{d}" for _, d in pairs])


def attach_job_ids(skills: DataFrame, fact: DataFrame, on: str = "raw_id", key: str = "job_id") -> DataFrame:
    """Inner join of child rows to the fact's key; rows without a fact row are dropped."""
    return skills.join(fact.select(on, key), on, "inner")


def attach_skill_ids(skills: DataFrame, dim: DataFrame, on: Sequence[str] = ("skill", "skill_category"),
                     key: str = "skill_id", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Inner join on skill and category; NULL skills never match."""
    d = dim.select(*on, key)
    return skills.join(broadcast_if_bounded(d, max_rows), list(on), "inner")
