"""CSV files kept in a table, published relations, posting versions, mart comparison and summaries of stored marts."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

from jobmart.plans.analytics import posting_cube, skill_bundles
from jobmart.plans.audits import unmerged_company_spellings
from jobmart.plans.comparison import MART_KEYS, compare_marts
from jobmart.plans.history import posting_history
from jobmart.plans.raw import jobs_raw, jobs_raw_with_line_no
from jobmart.plans.staging import stg_jobs
from jobmart.plans.warehouse import publish_warehouse
from jobmart.sources.files import read_table

AT = "2024-01-01 00:00:00"


def test_published_relations_are_readable_and_replaced(spark, sf0001, tmp_path):
    export = read_table(spark, sf0001, "job_export")
    first = {r.relation: r.n_rows for r in publish_warehouse(export, str(tmp_path), AT).collect()}
    assert len(first) == 11 and first["jobs_raw"] == export.count()
    again = {r.relation: r.n_rows for r in publish_warehouse(export, str(tmp_path), AT).collect()}
    assert again == first
    assert spark.sql("select count(distinct job_id) from marts_fact_jobs").first()[0] == first["fact_jobs"]


def test_mart_comparison(spark):
    def marts(rows, links):
        tables = {name: spark.createDataFrame(rows, f"{key} string, a int, b string") for name, key in MART_KEYS.items()}
        return tables | {"bridge_job_skills": spark.createDataFrame(links, "job_id string, skill_id string")}

    before = marts([("k", 1, None), ("l", None, "x"), ("m", 1, "y")], [("j", "s"), ("j", "s"), ("k", "s")])
    after = marts([("k", 1, None), ("l", 2, "x"), ("n", 1, "y"), ("o", 1, "y")], [("j", "s"), ("k", "s"), ("k", None)])
    found = {r.relation: tuple(r)[1:] for r in compare_marts(before, after).collect()}
    assert found == dict.fromkeys(MART_KEYS, (3, 4, 2, 1, 1)) | {"bridge_job_skills": (3, 3, 1, 1, 0)}
    assert all(tuple(r)[3:] == (0, 0, 0) for r in compare_marts(before, before).collect())


def test_cube_against_direct_totals(spark):
    rows = [("l1", "DE", "c1", dt.datetime(2023, 5, 1), 10.0), ("l1", "DA", "c1", dt.datetime(2023, 6, 30), None),
            ("l2", "DE", "c2", None, 30.0), (None, None, None, dt.datetime(2023, 7, 1), None), ("l3", "DE", "c1", None, 20.0)]
    fact = spark.createDataFrame(rows, "location_id string, job_title_short string, company_id string, "
                                       "job_posted_date timestamp_ntz, salary_year_avg double")
    country = {"l1": "A", "l2": "B", "l3": "B", None: None}
    places = spark.createDataFrame([(k, v) for k, v in country.items() if k], "location_id string, job_country string")
    groups = defaultdict(list)
    for location, title, company, date, salary in rows:
        values = (date and dt.date(date.year, (date.month - 1) // 3 * 3 + 1, 1), country[location], title)
        for n in range(4):
            for left_out in combinations(range(3), n):
                flags = tuple(i in left_out for i in range(3))
                groups[flags + tuple(None if f else v for f, v in zip(flags, values))].append((company, salary))
    want = {(*k, len(v), len({c for c, _ in v if c}), len(paid := [s for _, s in v if s]), sum(paid) / len(paid) if paid else None)
            for k, v in groups.items()}
    found = posting_cube(fact, places).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert posting_cube(fact.limit(0), places).count() == 0


def test_skill_bundles_against_all_subsets(spark):
    skills = [{"x": ["a", "b", "c"]}, {"x": ["a"], "y": ["b", "a"]}, {"x": ["a", "c"], "y": None}, {}, None,
              {"x": ["b", "c", "a"]}, {"x": ["d", "e"]}, {}, {}, {}]
    stg = spark.createDataFrame([(s,) for s in skills], "job_type_skills map<string,array<string>>")
    sets = [{n for names in (s or {}).values() for n in names or []} for s in skills]
    count = Counter(c for s in sets for n in range(2, 6) for c in combinations(sorted(s), n))
    for share in (0.2, 0.3):
        found = {tuple(r.skills): r.n_postings for r in skill_bundles(stg, share).collect()}
        assert found == {c: n for c, n in count.items() if n >= 10 * share}


def test_spellings_one_character_apart(spark):
    names = ["", "a", "b", "ab", "ba", "aab", "acme inc", "acme inc.", "acme inc,", "acmé inc", "acme  inc", "zz", "😀z"]

    def apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    companies = spark.createDataFrame([(n, k) for k, n in enumerate(names)], "company_name string, job_count long")
    found = [tuple(r) for r in unmerged_company_spellings(companies).collect()]
    want = {(a, b, names.index(a), names.index(b)) for a, b in combinations(sorted(names), 2) if apart(a, b)}
    assert len(found) == len(want) and set(found) == want
