"""The raw table equals a plain-Python load of the same export."""

from __future__ import annotations

import ast
import datetime as dt
import json

import pandas as pd
import pytest

from jobmart.functions.text import MISSING_TOKENS
from jobmart.plans.raw import jobs_raw
from jobmart.schemas import EXPORT_TEXT_COLUMNS, LITERAL_COLUMNS
from jobmart.sources.files import read_table


def python_value(text):
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
        json.dumps(value, allow_nan=False)
    except Exception:
        return None
    return json.loads(json.dumps(value))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_table_matches_python_load(spark, data_root, folder):
    path = data_root / folder
    if not path.is_dir():
        pytest.skip(f"{folder} is not present")
    pdf = pd.read_parquet(path / "job_export.parquet").sort_values("line_no").reset_index(drop=True)
    tokens = set(MISSING_TOKENS)
    want = {}
    for i, row in enumerate(pdf.itertuples(index=False), start=1):
        cells = {}
        for c in EXPORT_TEXT_COLUMNS:
            v = getattr(row, c)
            v = None if v is None or (isinstance(v, float) and pd.isna(v)) or v in tokens else v
            cells[c] = python_value(v) if c in LITERAL_COLUMNS else v
        want[i] = cells
    got = jobs_raw(read_table(spark, str(path), "job_export"), "2024-01-01 00:00:00").collect()
    assert len(got) == len(want)
    for r in got:
        assert r["ingestion_date"] == dt.datetime(2024, 1, 1)
        expected = want[r["id"]]
        for c in EXPORT_TEXT_COLUMNS:
            value = r[c]
            if c in LITERAL_COLUMNS:
                value = None if value is None else json.loads(value)
            assert value == expected[c], (r["id"], c)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_invalid_literal_counts_match_python(spark, data_root, folder):
    from jobmart.plans.profile import export_text, invalid_literals

    path = data_root / folder
    if not path.is_dir():
        pytest.skip(f"{folder} is not present")
    pdf = pd.read_parquet(path / "job_export.parquet")
    tokens = set(MISSING_TOKENS)
    want = {}
    for col, kind in (("job_skills", list), ("job_type_skills", dict)):
        bad = 0
        for v in pdf[col]:
            if v is None or (isinstance(v, float) and pd.isna(v)) or v in tokens:
                continue
            try:
                value = ast.literal_eval(v)
                json.dumps(value, allow_nan=False)
                ok = type(value) is kind
            except Exception:
                ok = False
            bad += not ok
        want[col] = bad
    got = {r["column_name"]: r["invalid_cells"]
           for r in invalid_literals(export_text(read_table(spark, str(path), "job_export"))).collect()}
    assert got == want


def test_repair_loss_counts_match_python(spark, data_root):
    from jobmart.plans.raw import repair_loss

    path = data_root / "sf0.01"
    pdf = pd.read_parquet(path / "job_export.parquet")
    tokens = set(MISSING_TOKENS)
    want = {}
    for col in LITERAL_COLUMNS:
        present = [v for v in pdf[col] if v is not None and not (isinstance(v, float) and pd.isna(v)) and v not in tokens]
        want[col] = (len(present), sum(python_value(v) is None for v in present))
    got = {r["column_name"]: (r["cells_present"], r["cells_lost"])
           for r in repair_loss(read_table(spark, str(path), "job_export")).collect()}
    assert got == want
