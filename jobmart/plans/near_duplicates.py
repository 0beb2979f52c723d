"""Near-duplicate postings: the same job posted twice with trivial differences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def normalized_title(c: str) -> F.Column:
    """Lower case, white-space runs collapsed to one space, outer spaces removed."""
    return F.trim(F.regexp_replace(F.lower(F.col(c)), r"\s+", " "))


def _wall_clock_micros(c: str) -> F.Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp, read as wall-clock time."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {c})")


def near_duplicate_postings(stg: DataFrame, window_seconds: int = DAY_SECONDS) -> DataFrame:
    """Pairs (raw_id_a < raw_id_b) with equal company, location and normalised title,
    posted at most ``window_seconds`` apart.

    A band join: each posting gets a time bucket of ``window_seconds``; a
    pair within the window lies in the same or adjacent buckets, so one side
    is replicated into its bucket and the next one and joined on (company,
    location, title, bucket). Only postings that can actually be within the
    window meet: a busy company, location and title does not pair every
    posting with every other.
    """
    base = stg.filter(
        F.col("company_name_normalized").isNotNull() & F.col("job_location").isNotNull()
        & F.col("job_posted_date").isNotNull() & F.col("job_title").isNotNull()
    ).select(
        "raw_id",
        F.col("company_name_normalized").alias("company"),
        F.col("job_location").alias("location"),
        normalized_title("job_title").alias("title"),
        _wall_clock_micros("job_posted_date").alias("t"),
    ).withColumn("bucket", F.floor(F.col("t") / F.lit(window_seconds * 1_000_000)).cast("bigint"))
    left = base.select(*[F.col(c).alias(f"a_{c}") for c in base.columns])
    right = base.select(
        *[F.col(c).alias(f"b_{c}") for c in base.columns if c != "bucket"],
        F.explode(F.array(F.col("bucket"), F.col("bucket") + 1)).alias("b_bucket"),
    )
    cond = (
        (F.col("a_company") == F.col("b_company"))
        & (F.col("a_location") == F.col("b_location"))
        & (F.col("a_title") == F.col("b_title"))
        & (F.col("a_bucket") == F.col("b_bucket"))
        & (F.col("a_raw_id") != F.col("b_raw_id"))
        & (F.abs(F.col("a_t") - F.col("b_t")) <= F.lit(window_seconds * 1_000_000))
    )
    pairs = left.join(right, cond).select(
        F.least("a_raw_id", "b_raw_id").alias("raw_id_a"), F.greatest("a_raw_id", "b_raw_id").alias("raw_id_b")
    )
    # A pair in one bucket is found from both sides; a pair in adjacent buckets once.
    return pairs.distinct()
