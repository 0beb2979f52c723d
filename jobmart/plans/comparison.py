"""What a refresh with a new delivery adds to, removes from and changes in the marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.schemas import EXPORT_TEXT_COLUMNS

MART_KEYS = {"dim_companies": "company_id", "dim_locations": "location_id", "dim_skills": "skill_id",
             "dim_job_types": "job_type_id", "fact_jobs": "job_id"}


def with_delivery(export: DataFrame, delivery: DataFrame) -> DataFrame:
    """The export's lines followed by the delivery's, numbered on."""
    last = export.agg(F.max("line_no")).first()[0] or 0
    return export.select("line_no", *EXPORT_TEXT_COLUMNS).unionByName(
        delivery.select((F.col("line_no") + last + 1).alias("line_no"), *EXPORT_TEXT_COLUMNS))


def _counts(relation: str, changes: DataFrame) -> DataFrame:
    """Totals of ``n_before``, ``n_after`` and ``changed`` over groups of equal rows or keys."""
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    more = F.col("n_after") - F.col("n_before")
    return changes.agg(
        total("n_before").alias("n_before"), total("n_after").alias("n_after"),
        total(F.greatest(more, F.lit(0))).alias("added"), total(F.greatest(-more, F.lit(0))).alias("removed"),
        total(F.col("changed").cast("int")).alias("changed")).select(F.lit(relation).alias("relation"), "*")


def compare_marts(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """One row per mart. Dimensions and the fact are compared by key, the bridge by whole rows."""
    found = []
    for relation, key in MART_KEYS.items():
        row = F.struct(*[c for c in before[relation].columns if c != key])
        old, new = (tables[relation].select(key, row.alias(side)) for tables, side in ((before, "old"), (after, "new")))
        found.append(_counts(relation, old.join(new, key, "full").select(
            F.col("old").isNotNull().cast("int").alias("n_before"), F.col("new").isNotNull().cast("int").alias("n_after"),
            (F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"))))
    links = before["bridge_job_skills"].withColumn("is_new", F.lit(False)).unionByName(
        after["bridge_job_skills"].withColumn("is_new", F.lit(True)))
    found.append(_counts("bridge_job_skills", links.groupBy(*before["bridge_job_skills"].columns).agg(
        F.count_if(~F.col("is_new")).alias("n_before"), F.count_if("is_new").alias("n_after"),
        F.lit(False).alias("changed"))))
    return reduce(DataFrame.unionByName, found)
