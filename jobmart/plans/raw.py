"""Raw layer: the export as loaded, one row per line, plus checks on the loaded text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from jobmart.functions.grammar import (
    is_valid_boolean_text,
    is_valid_double_text,
    is_valid_timestamp_text,
)
from jobmart.operators.columns import conform_columns, missing_to_null, stamp_ingestion
from jobmart.operators.nested import repair_literal_columns, repair_loss_counts
from jobmart.operators.partitioning import spread_for_cpu
from jobmart.operators.rowids import assign_row_ids
from jobmart.schemas import (
    BOOLEAN_COLUMNS,
    DOUBLE_COLUMNS,
    EXPORT_TEXT_COLUMNS,
    LITERAL_COLUMNS,
    RAW_COLUMNS,
    TIMESTAMP_COLUMNS,
)


def nulled_export(export: DataFrame, keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """The export's text columns in export order with missing tokens as NULL, plus ``keep``."""
    conformed = conform_columns(export, [*keep, *EXPORT_TEXT_COLUMNS])
    return missing_to_null(conformed, EXPORT_TEXT_COLUMNS)


def jobs_raw(export: DataFrame, at: dt.datetime | str | None = None, order_col: str = "line_no",
             losses: Observation | None = None) -> DataFrame:
    """The raw table: dense ids in file order, nulled text, repaired literals, load time.

    No line is dropped; repeated lines stay. ``export`` needs a unique integer
    ``order_col`` giving file order (``line_no`` of the export tables, or the
    one :func:`jobmart.sources.files.read_csv_text` adds).

    With ``losses``, the same pass also counts, per literal column, cells
    present before repair (``<col>_present``) and cells repair turned into
    NULL (``<col>_lost``); they are available once the result is written.
    """
    nulled = nulled_export(export, keep=(order_col,))
    # Numbering needs only the order column, so it runs before the repair (in
    # place when the export's partitions are already in line order).
    with_ids = spread_for_cpu(assign_row_ids(nulled, order_col, "id", in_place_if_ordered=True), probe=export)
    before = [f"__before_{c}" for c in LITERAL_COLUMNS]
    kept = with_ids.select("*", *[F.col(c).alias(b) for c, b in zip(LITERAL_COLUMNS, before)])
    repaired = repair_literal_columns(kept, LITERAL_COLUMNS)
    if losses is not None:
        metrics = []
        for c, b in zip(LITERAL_COLUMNS, before):
            metrics.append(F.count(b).alias(f"{c}_present"))
            metrics.append(F.count_if(F.col(b).isNotNull() & F.col(c).isNull()).alias(f"{c}_lost"))
        repaired = repaired.observe(losses, *metrics)
    return stamp_ingestion(repaired.drop(*before), at).select(*RAW_COLUMNS)


def jobs_raw_from_csv(spark, csv_path: str, at: dt.datetime | str | None = None,
                      multi_line: bool = True) -> DataFrame:
    """The raw table of headed CSV export files (ids follow file order)."""
    from jobmart.sources.files import read_csv_text

    return jobs_raw(read_csv_text(spark, csv_path, multi_line=multi_line), at)


def jobs_raw_with_line_no(export: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """The raw table plus the export's ``line_no`` (for merges that report the line)."""
    nulled = nulled_export(export)
    with_ids = assign_row_ids(nulled, "line_no", "id", in_place_if_ordered=True)
    repaired = repair_literal_columns(with_ids, LITERAL_COLUMNS)
    return stamp_ingestion(repaired, at).select(*RAW_COLUMNS, "line_no")


def repair_skill_literals(export: DataFrame) -> DataFrame:
    """Per line: the JSON repairs of both skill columns, after missing tokens are nulled."""
    repaired = repair_literal_columns(spread_for_cpu(nulled_export(export)), LITERAL_COLUMNS)
    return repaired.select(
        "line_no",
        F.col("job_skills").alias("job_skills_json"),
        F.col("job_type_skills").alias("job_type_skills_json"),
    )


def repair_loss(export: DataFrame) -> DataFrame:
    """Per skill column: cells present after nulling, and those repair turned into NULL."""
    nulled = spread_for_cpu(nulled_export(export, keep=())).select(
        *LITERAL_COLUMNS, *[F.col(c).alias(f"{c}__before") for c in LITERAL_COLUMNS]
    )
    side_by_side = repair_literal_columns(nulled, LITERAL_COLUMNS).select(
        *[F.col(f"{c}__before") for c in LITERAL_COLUMNS],
        *[F.col(c).alias(f"{c}__after") for c in LITERAL_COLUMNS],
    )
    return repair_loss_counts(side_by_side, {c: (f"{c}__before", f"{c}__after") for c in LITERAL_COLUMNS})


def export_head(export: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines in file order, nulled: a top-n, not a global sort."""
    return nulled_export(export).orderBy("line_no").limit(n)


def cast_failures(raw: DataFrame, export: DataFrame | None = None) -> DataFrame:
    """Loaded cells whose text fails the typing casts, one row per id and column.

    ``raw`` is the raw table; ``export`` (optional) supplies ``line_no`` by id
    order. When ``raw`` already carries ``line_no`` it is used directly.
    """
    checks = (
        [(c, is_valid_boolean_text) for c in BOOLEAN_COLUMNS]
        + [(c, is_valid_timestamp_text) for c in TIMESTAMP_COLUMNS]
        + [(c, is_valid_double_text) for c in DOUBLE_COLUMNS]
    )
    cells = F.array(
        *[
            F.when(F.col(c).isNotNull() & ~valid(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
            for c, valid in checks
        ]
    )
    out = raw.select(
        "id", "line_no", F.col("job_title").isNotNull().alias("is_titled"),
        F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("cell"),
    )
    return out.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("cell.column_name").alias("column_name"),
        F.col("cell.value").alias("value"),
        "is_titled",
    )


def raw_with_line_no(export: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """The raw table plus the export's ``line_no`` (for reports that name the line)."""
    nulled = nulled_export(export)
    with_ids = assign_row_ids(nulled, "line_no", "id", in_place_if_ordered=True)
    return stamp_ingestion(with_ids, at)
