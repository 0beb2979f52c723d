"""Reference SQL (DuckDB) for the export profile statistics."""

from __future__ import annotations

from jobmart.plans.warehouse_sql import STAGED_POSTINGS_CTE
from jobmart.schemas import EXPORT_TEXT_COLUMNS

_COLS = list(EXPORT_TEXT_COLUMNS)

PROFILE_NULLS_SQL = STAGED_POSTINGS_CTE + """,
counts as (
  select column_name, cast(null_count as bigint) as null_count from (
    unpivot (select """ + ", ".join(f"count(*) filter (where {c} is null) as {c}" for c in _COLS) + """ from nulled)
    on """ + ", ".join(_COLS) + """ into name column_name value null_count)
)
select column_name, null_count,
       cast(row_number() over (order by null_count desc, column_name asc) as integer) as rank
from counts
"""

PROFILE_DUPLICATES_SQL = STAGED_POSTINGS_CTE + """
select cast(count(*) - (select count(*) from (select distinct """ + ", ".join(_COLS) + """ from nulled)) as bigint)
       as duplicate_rows
from nulled
"""

PROFILE_CARDINALITY_SQL = STAGED_POSTINGS_CTE + """
select 'job_title_short' as column_name, cast(count(distinct job_title_short) as bigint) as distinct_values from nulled
union all select 'company_name', cast(count(distinct company_name) as bigint) from nulled
union all select 'job_country', cast(count(distinct job_country) as bigint) from nulled
union all select 'job_schedule_type', cast(count(distinct job_schedule_type) as bigint) from nulled
"""

# A valid posted date: YYYY-MM-DD that is a real date, optionally a space or T
# and HH:MM, HH:MM:SS or HH:MM:SS.fraction.
VALID_TIMESTAMP_SQL = (
    "(regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]([01]\\d|2[0-3]):[0-5]\\d(:[0-5]\\d(\\.\\d+)?)?)?')"
    " and try_cast(substr({c}, 1, 10) as date) is not null)"
)

PROFILE_INVALID_DATES_SQL = STAGED_POSTINGS_CTE + (
    "select cast(count(*) filter (where job_posted_date is null or not "
    + VALID_TIMESTAMP_SQL.format(c="job_posted_date")
    + ") as bigint) as invalid_dates from nulled"
)

REMOTE_FLAG_COUNTS_SQL = STAGED_POSTINGS_CTE + """
select job_work_from_home as value, cast(count(*) as bigint) as n_rows
from nulled where job_work_from_home is not null group by 1
"""

TOP_COUNTRIES_SQL = STAGED_POSTINGS_CTE + """
select cast(row_number() over (order by n_rows desc, job_country asc) as integer) as rank, job_country, n_rows
from (select job_country, cast(count(*) as bigint) as n_rows from nulled
      where job_country is not null group by 1 order by n_rows desc, job_country asc limit 10) t
"""

_BOOL_SQL = "regexp_full_match({c}, '[ \\t\\n\\x0B\\f\\r]*(true|false|t|f|yes|no|y|n|1|0)[ \\t\\n\\x0B\\f\\r]*', 'i')"
_DOUBLE_SQL = "regexp_full_match({c}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')"
_CAST_CHECKS = (
    [(c, _BOOL_SQL) for c in ("job_work_from_home", "job_no_degree_mention", "job_health_insurance")]
    + [("job_posted_date", VALID_TIMESTAMP_SQL)]
    + [(c, _DOUBLE_SQL) for c in ("salary_year_avg", "salary_hour_avg")]
)

CAST_FAILURES_SQL = STAGED_POSTINGS_CTE + "\n" + "\nunion all\n".join(
    f"select id, line_no, '{c}' as column_name, {c} as value, job_title is not null as is_titled "
    f"from raw where {c} is not null and not {rule.format(c=c)}"
    for c, rule in _CAST_CHECKS
)
