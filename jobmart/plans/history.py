"""The versions each posting went through, from the export and later deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.plans.rescrape import typed_delivery
from jobmart.schemas import BOOLEAN_COLUMNS, DOUBLE_COLUMNS, POSTING_KEY

DETAILS = ("job_title_short", "job_via", "job_schedule_type", *BOOLEAN_COLUMNS, "salary_rate", *DOUBLE_COLUMNS,
           "job_skills", "job_type_skills")


def posting_history(stg: DataFrame, delivery: DataFrame) -> DataFrame:
    """One row per posting and version of its details, with the time the version was valid.

    ``stg`` must carry the export ``line_no``; its row is a posting's first
    state. Of deliveries at the same time the last line counts. A state that
    repeats the details before it continues their version.
    """
    columns = [*POSTING_KEY, "source", "line_no", "valid_from", *DETAILS]
    exported = stg.withColumns({"source": F.lit("export"), "valid_from": F.lit(None).cast("timestamp_ntz")})
    delivered = typed_delivery(delivery).withColumns(
        {"source": F.lit("rescrape"), "valid_from": F.col("delivered_at").cast("timestamp_ntz")})
    at_once = Window.partitionBy(*POSTING_KEY, "valid_from").orderBy(F.desc("line_no"))
    last = delivered.select(*columns, F.row_number().over(at_once).alias("n")).filter("n = 1").drop("n")

    in_time = Window.partitionBy(*POSTING_KEY).orderBy(F.col("valid_from").asc_nulls_first())
    # Maps cannot be compared, their sorted entries can.
    details = F.struct(*DETAILS[:-1], F.array_sort(F.map_entries("job_type_skills")).alias("skills"))
    states = exported.select(*columns).unionByName(last).withColumn("__details", details)
    starts = states.withColumn("__before", F.lag("__details").over(in_time)).filter(
        F.col("__before").isNull() | ~F.col("__details").eqNullSafe(F.col("__before")))
    return starts.select(
        *POSTING_KEY, F.row_number().over(in_time).alias("version"), "source", "line_no", "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        F.lead("source").over(in_time).isNull().alias("is_current"), *DETAILS)
