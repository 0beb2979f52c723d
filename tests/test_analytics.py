"""Mart analytics against brute-force Python over the same staged postings."""

from __future__ import annotations

import itertools
import statistics
from collections import Counter, defaultdict

import pytest

from jobmart.plans import analytics
from jobmart.plans.raw import jobs_raw
from jobmart.plans.warehouse import model_graph
from jobmart.sources.files import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def wh(request, spark, data_root):
    folder = data_root / request.param
    if not folder.is_dir():
        pytest.skip(f"{request.param} is not present")
    raw = jobs_raw(read_table(spark, str(folder), "job_export"), "2024-01-01 00:00:00").cache()
    return model_graph(raw)


@pytest.fixture(scope="module")
def postings(wh):
    """raw_id -> (title family, posted month, salary, set of skill names)."""
    out = {}
    for r in wh.stg_jobs.collect():
        names = set()
        for arr in (r["job_type_skills"] or {}).values():
            for s in arr or []:
                if s is not None:
                    names.add(s.strip(" "))
        month = r["job_posted_date"].date().replace(day=1) if r["job_posted_date"] else None
        out[r["raw_id"]] = (r["job_title_short"], month, r["salary_year_avg"], names)
    return out


def test_pairs_from_staging_equal_pairs_from_marts(wh):
    a = {(r["job_id"], r["skill"]) for r in analytics.posting_skills(wh.stg_jobs).collect()}
    b = {(r["job_id"], r["skill"]) for r in
         analytics.posting_skills_from_marts(wh.fact_jobs, wh.bridge_job_skills, wh.dim_skills).collect()}
    assert a == b


def test_skill_demand_by_title(wh, postings):
    totals = Counter(t for t, _, _, _ in postings.values())
    want = Counter((t, s) for t, _, _, names in postings.values() for s in names)
    got = {(r["job_title_short"], r["skill"]): (r["n_postings"], r["share"])
           for r in analytics.skill_demand_by_title(wh.stg_jobs).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(n / totals[k[0]])


def test_top_skills_per_title(wh, postings):
    want = Counter((t, s) for t, _, _, names in postings.values() for s in names)
    by_title = defaultdict(list)
    for (t, s), n in want.items():
        by_title[t].append((-n, s))
    got = {(r["job_title_short"], r["rank"]): r["skill"] for r in analytics.top_skills_per_title(wh.stg_jobs).collect()}
    for t, items in by_title.items():
        for rank, (_, s) in enumerate(sorted(items)[:10], start=1):
            assert got[(t, rank)] == s


def test_pair_cooccurrence(wh, postings):
    want = Counter(p for _, _, _, names in postings.values() for p in itertools.combinations(sorted(names), 2))
    got = {(r["skill_a"], r["skill_b"]): r["n_postings"] for r in analytics.skill_pair_cooccurrence(wh.stg_jobs).collect()}
    assert got == dict(want)


def test_median_salary_by_skill(wh, postings):
    paid = defaultdict(list)
    for _, _, sal, names in postings.values():
        if sal is not None:
            for s in names:
                paid[s].append(sal)
    got = {r["skill"]: (r["n_postings"], r["median_salary"]) for r in analytics.median_salary_by_skill(wh.stg_jobs).collect()}
    assert set(got) == set(paid)
    for s, v in paid.items():
        assert got[s][0] == len(v) and got[s][1] == pytest.approx(statistics.median(v))


def test_skill_share_by_month(wh, postings):
    totals = Counter(m for _, m, _, _ in postings.values() if m is not None)
    want = Counter((m, s) for _, m, _, names in postings.values() if m is not None for s in names)
    got = {(r["month"], r["skill"]): (r["n_postings"], r["share"]) for r in analytics.skill_share_by_month(wh.stg_jobs).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert got[k] == (n, pytest.approx(n / totals[k[0]]))


def test_approximate_results_within_their_bounds(wh, postings):
    exact = Counter(s for _, _, _, names in postings.values() for s in names)
    top = analytics.approx_top_skills(wh.stg_jobs, 20).collect()
    assert len(top) == min(20, len(exact))
    for r in top:
        assert abs(r["approx_postings"] - exact[r["skill"]]) <= 0.02 * exact[r["skill"]]
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    must = {s for s, n in exact.items() if n > 1.05 * twentieth}
    assert must <= {r["skill"] for r in top}

    fact = wh.fact_jobs.collect()
    loc_country = {r["location_id"]: r["job_country"] for r in wh.dim_locations.collect()}
    companies = defaultdict(set)
    for r in fact:
        country = loc_country.get(r["location_id"]) if r["location_id"] else None
        companies[country]
        if r["company_id"] is not None:
            companies[country].add(r["company_id"])
    got = {r["country"]: r["approx_companies"] for r in
           analytics.approx_distinct_companies_by_country(wh.fact_jobs, wh.dim_locations).collect()}
    assert set(got) == set(companies)
    for c, ids in companies.items():
        n = len(ids)
        assert abs(got[c] - n) <= (2 if n < 40 else 0.05 * n)

    salaries = defaultdict(list)
    for r in fact:
        if r["salary_year_avg"] is not None:
            salaries[r["job_title_short"]].append(r["salary_year_avg"])
    for r in analytics.approx_salary_quantiles_by_title(wh.fact_jobs).collect():
        vals = sorted(salaries[r["job_title_short"]])
        n = len(vals)
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.9, r["p90"])):
            exact_rank = max(1, -(-int(q * n * 1_000_000) // 1_000_000))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_skill_demand_by_country(wh, postings):
    country_of = {r["job_location"]: r["job_country"] for r in wh.dim_locations.collect()}
    loc = {r["raw_id"]: r["job_location"] for r in wh.stg_jobs.select("raw_id", "job_location").collect()}
    totals, want = Counter(), Counter()
    for raw_id, (_, _, _, names) in postings.items():
        c = country_of.get(loc[raw_id]) if loc[raw_id] is not None else None
        totals[c] += 1
        for s in names:
            want[(c, s)] += 1
    got = {(r["country"], r["skill"]): (r["n_postings"], r["share"])
           for r in analytics.skill_demand_by_country(wh.stg_jobs, wh.dim_locations).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert got[k] == (n, pytest.approx(n / totals[k[0]]))


def test_skill_graph_on_real_postings(wh, postings):
    import numpy as np

    from jobmart.plans.skill_graph import skill_cooccurrence_components, skill_rank

    pairs = Counter(p for _, _, _, names in postings.values() for p in itertools.combinations(sorted(names), 2))
    nodes = sorted({s for _, _, _, names in postings.values() for s in names})
    threshold = 3
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), n in pairs.items():
        if n >= threshold:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    want = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    got = dict(skill_cooccurrence_components(wh.stg_jobs, threshold).collect())
    assert got == want

    in_graph = sorted({s for p in pairs for s in p})
    idx = {n: i for i, n in enumerate(in_graph)}
    w = np.zeros((len(in_graph), len(in_graph)))
    for (a, b), n in pairs.items():
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = n
    m = w / w.sum(axis=0, keepdims=True)
    r = np.linalg.solve(np.eye(len(in_graph)) - 0.85 * m, np.full(len(in_graph), 0.15 / len(in_graph)))
    r = r / r.sum()
    ranks = dict(skill_rank(wh.stg_jobs).collect())
    assert set(ranks) == set(in_graph)
    for s, i in idx.items():
        assert abs(ranks[s] - r[i]) < 1e-8
