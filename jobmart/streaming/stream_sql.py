"""Reference SQL (DuckDB) for the final results of the delivery streams."""

from __future__ import annotations

from jobmart.functions.text import MISSING_TOKENS
from jobmart.plans.profile_sql import VALID_TIMESTAMP_SQL
from jobmart.schemas import EXPORT_TEXT_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_NULLED = ",\n    ".join(
    f"case when {c} in ({_TOKENS}) then null else {c} end as {c}" for c in EXPORT_TEXT_COLUMNS
)
_COLS = ", ".join(EXPORT_TEXT_COLUMNS)

DELIVERY_NULLED_CTE = f"""
with lines as (
  select line_no, delivered_at,
    {_NULLED}
  from job_rescrape
)
"""

STREAM_RESCRAPE_LATEST_SQL = DELIVERY_NULLED_CTE + f"""
select line_no, delivered_at, {_COLS}, n_versions from (
  select *, row_number() over (partition by job_title, company_name, job_posted_date, job_location
                               order by delivered_at desc, line_no desc) as rn,
         cast(count(*) over (partition by job_title, company_name, job_posted_date, job_location) as bigint)
           as n_versions
  from lines where job_title is not null) t
where rn = 1
"""

STREAM_DAILY_POSTING_COUNTS_SQL = DELIVERY_NULLED_CTE + f"""
, firsts as (
  select {_COLS}, min(delivered_at) as first_delivered_at
  from lines
  where job_title is not null and job_posted_date is not null and {VALID_TIMESTAMP_SQL.format(c="job_posted_date")}
  group by all
)
select cast(cast(job_posted_date as timestamp) as date) as posted_day, job_title_short,
       cast(count(*) as bigint) as n_postings,
       cast(count(*) filter (where first_delivered_at > cast(job_posted_date as timestamp) + interval 30 days)
            as bigint) as n_late
from firsts group by 1, 2
"""
