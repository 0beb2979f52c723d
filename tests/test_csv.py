"""Reading headed CSV exports as text with a file-order line number."""

from __future__ import annotations

from jobmart.sources.files import read_csv_text

# Made-up export lines: a quoted comma, a doubled quote and a quoted newline in one title.
CSV_A = 'job_title,company_name\n"Data, ""Senior""\nEngineer",Acme\nAnalyst,NA\n'
CSV_B = "job_title,company_name\nScientist,Beta\nShort\n"


def test_quoted_fields_and_line_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text(CSV_A)
    (tmp_path / "b.csv").write_text(CSV_B)
    rows = read_csv_text(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [1, 2, 3, 4]
    assert rows[0]["job_title"] == 'Data, "Senior"\nEngineer'
    assert rows[1]["company_name"] == "NA"
    assert rows[3]["job_title"] == "Short" and rows[3]["company_name"] is None
