"""Near-duplicate pairs against an all-pairs check on a small hand-made staging table."""

from __future__ import annotations

import datetime as dt
import itertools
import re

from jobmart.plans.near_duplicates import near_duplicate_postings

T0 = dt.datetime(2023, 3, 1, 8, 0, 0)
# Made-up postings for the test: same job reposted within or beyond a day,
# with white-space and case differences, NULLs and other companies.
ROWS = [
    (1, "Data  Engineer", "acme", "Austin, TX", T0),
    (2, "data engineer", "acme", "Austin, TX", T0 + dt.timedelta(hours=23, minutes=59)),
    (3, "Data Engineer ", "acme", "Austin, TX", T0 + dt.timedelta(hours=24)),
    (4, "Data Engineer", "acme", "Austin, TX", T0 + dt.timedelta(hours=49)),
    (5, "Data Engineer", "acme", "Boston, MA", T0),
    (6, "Data Engineer", "beta", "Austin, TX", T0),
    (7, "Data Engineer", None, "Austin, TX", T0),
    (8, "Data Engineer", "acme", None, T0),
    (9, "Data Engineer", "acme", "Austin, TX", None),
    (10, "Data\tEngineer", "acme", "Austin, TX", T0 + dt.timedelta(days=1, hours=12)),
]


def test_pairs_match_all_pairs_check(spark):
    df = spark.createDataFrame(ROWS, "raw_id long, job_title string, company_name_normalized string, "
                                     "job_location string, job_posted_date timestamp_ntz")
    got = {(r[0], r[1]) for r in near_duplicate_postings(df).collect()}

    def norm(t):
        return re.sub(r"\s+", " ", t.lower()).strip(" ")

    want = set()
    for a, b in itertools.combinations(ROWS, 2):
        if None in (a[2], a[3], a[4], b[2], b[3], b[4]):
            continue
        if a[2] == b[2] and a[3] == b[3] and norm(a[1]) == norm(b[1]) and abs(a[4] - b[4]) <= dt.timedelta(hours=24):
            want.add((min(a[0], b[0]), max(a[0], b[0])))
    assert got == want
    assert (1, 3) in got and (1, 4) not in got
