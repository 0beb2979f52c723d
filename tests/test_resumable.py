"""A file-by-file load stopped part way resumes to exactly the one-shot table."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobmart.plans.raw import jobs_raw
from jobmart.sources.files import read_table
from jobmart.sources.resumable import WAVES, committed_files, read_loaded, resume_raw_load

AT = "2024-01-01 00:00:00"


def test_stop_and_restart(spark, data_root, tmp_path):
    export = read_table(spark, str(data_root / "sf0.1"), "job_export")
    target = str(tmp_path / "raw")
    first = resume_raw_load(export, target, AT, max_files=1)
    assert committed_files(spark, target).count() == 1
    # A stop between a file's data and its manifest entry leaves an unlisted folder.
    first.limit(5).write.parquet(f"{target}/data/file=leftover/attempt=stopped")
    done = resume_raw_load(export, target, AT)
    again = resume_raw_load(export, target, AT)
    want = jobs_raw(export, AT)
    assert done.count() == want.count() == again.count()
    assert done.exceptAll(want).count() == 0 and want.exceptAll(done).count() == 0
    assert read_loaded(spark, target).exceptAll(want).count() == 0


def test_many_files_take_few_jobs(spark, sf0001, tmp_path):
    export = read_table(spark, sf0001, "job_export").withColumn("source_file", F.concat(F.lit("part "), F.col("line_no") % 60))
    target = str(tmp_path / "raw")
    done = resume_raw_load(export, target, AT)
    want = jobs_raw(export, AT)
    assert committed_files(spark, target).count() == 60 and len(list((tmp_path / "raw" / "data").iterdir())) <= WAVES
    assert done.exceptAll(want).count() == 0 and want.exceptAll(done).count() == 0
