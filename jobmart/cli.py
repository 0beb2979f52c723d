"""Command line: build the warehouse from an export, or profile an export.

Run with ``spark-submit jobmart/cli.py ...`` or ``python -m jobmart.cli ...``:

    build   --csv PATH | --parquet PATH  --target DIR [--at TIME] [--accepted PATH]
    profile --csv PATH | --parquet PATH  [--output DIR]
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _export(spark: SparkSession, args):
    from jobmart.sources.files import read_csv_text

    if args.csv:
        return read_csv_text(spark, args.csv, multi_line=not args.single_line)
    return spark.read.parquet(args.parquet)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="jobmart")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("build", "profile"):
        p = sub.add_parser(name)
        src = p.add_mutually_exclusive_group(required=True)
        src.add_argument("--csv", help="headed CSV file or folder of files")
        src.add_argument("--parquet", help="Parquet export with line_no and the text columns")
        p.add_argument("--single-line", action="store_true", help="CSV fields never span lines")
        if name == "build":
            p.add_argument("--target", required=True, help="warehouse folder (replaced)")
            p.add_argument("--at", default=None, help="load time, YYYY-MM-DD HH:MM:SS (default: now)")
            p.add_argument("--accepted", default=None, help="Parquet accepted-values table")
        else:
            p.add_argument("--output", default=None, help="folder for the profile table")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"jobmart-{args.command}").getOrCreate()
    export = _export(spark, args)
    if args.command == "build":
        from jobmart.operators.quality import DataQualityError
        from jobmart.plans.warehouse import build_warehouse, default_accepted_values

        accepted = spark.read.parquet(args.accepted) if args.accepted else default_accepted_values(spark)
        try:
            result = build_warehouse(export, accepted, args.target, args.at)
        except DataQualityError as err:
            err.report.orderBy("check_name").show(100, truncate=False)
            print(err, file=sys.stderr)
            return 1
        print(f"loaded {result.rows_loaded} rows into {args.target}")
        result.report.orderBy("check_name").show(100, truncate=False)
        return 0
    from jobmart.plans.profile import profile_report

    report = profile_report(export)
    if args.output:
        report.write.mode("overwrite").parquet(args.output)
    report.show(500, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
