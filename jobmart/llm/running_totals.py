"""Running totals over groups too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def running_total(rows: DataFrame, group: str, bucket: Column, order: list[str], value: str,
                  into: str) -> DataFrame:
    """``rows`` with ``into``: the sum of ``value`` over the rows before each one in its group.

    Rows of a group are ordered by ``bucket`` (a number), then by ``order``.
    Each bucket is summed by itself and starts from the total of the buckets
    before it, so a group holding most rows is shared by as many tasks as it
    has buckets. ``group`` must not be null; ``rows`` is read twice.
    """
    bucketed = rows.withColumn("__bucket", bucket)
    earlier = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = bucketed.groupBy(group, "__bucket").agg(F.sum(value).alias("__total")).select(
        group, "__bucket", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__start"))
    within = Window.partitionBy(group, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return bucketed.join(starts, [group, "__bucket"]).withColumn(
        into, F.col("__start") + F.coalesce(F.sum(value).over(within), F.lit(0))).drop("__bucket", "__start")
