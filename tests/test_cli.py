"""The command line builds a warehouse (failing after writing when a check fails) and profiles."""

from __future__ import annotations

from jobmart.cli import main


def test_build_and_profile(spark, sf0001, tmp_path):
    export = f"{sf0001}/job_export.parquet"
    accepted = f"{sf0001}/accepted_values.parquet"
    target = tmp_path / "wh"
    code = main(["build", "--parquet", export, "--target", str(target), "--at", "2024-01-01 00:00:00",
                 "--accepted", accepted])
    report = spark.read.parquet(str(target / "checks" / "report"))
    failed = report.filter("not passed").count()
    assert code == (1 if failed else 0)
    assert spark.read.parquet(str(target / "marts" / "fact_jobs")).count() > 0
    out = tmp_path / "profile"
    assert main(["profile", "--parquet", export, "--output", str(out)]) == 0
    sections = {r["section"] for r in spark.read.parquet(str(out)).select("section").distinct().collect()}
    assert {"shape", "nulls", "duplicates", "cardinality", "invalid_dates", "invalid_literals", "top_countries",
            "sample"} <= sections
