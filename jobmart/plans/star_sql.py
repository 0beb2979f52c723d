"""Reference SQL (DuckDB) for the star-schema tables and simple mart summaries."""

from __future__ import annotations

from jobmart.functions.keys import SURROGATE_NULL
from jobmart.plans.warehouse_sql import STAGED_POSTINGS_CTE

_NULL = f"'{SURROGATE_NULL}'"

STAR_DIM_DATE_SQL = STAGED_POSTINGS_CTE + """
select d as date_key, cast(year(d) as integer) as year, cast(quarter(d) as integer) as quarter,
       cast(month(d) as integer) as month, cast(weekofyear(d) as integer) as iso_week
from (select distinct cast(job_posted_date as date) as d from staged where job_posted_date is not null) t
"""

STAR_DIM_LOCATION_SQL = STAGED_POSTINGS_CTE + """
select md5(job_location) as location_id, job_location,
       case when strpos(job_location, ',') > 0 then split_part(job_location, ',', 1) end as city,
       job_country_clean as country, job_location = 'Anywhere' as is_remote
from locations
"""

STAR_DIM_JOB_ATTRIBUTES_SQL = STAGED_POSTINGS_CTE + f"""
select md5(concat_ws('-', coalesce(cast(job_work_from_home as varchar), {_NULL}),
                          coalesce(cast(job_no_degree_mention as varchar), {_NULL}),
                          coalesce(cast(job_health_insurance as varchar), {_NULL}))) as job_attributes_id,
       job_work_from_home as work_from_home, job_no_degree_mention as no_degree_mention,
       job_health_insurance as health_insurance
from (select distinct job_work_from_home, job_no_degree_mention, job_health_insurance from staged) t
"""

STAR_FACT_JOB_POSTINGS_SQL = STAGED_POSTINGS_CTE + f"""
select f.job_id, f.raw_id, f.company_id, f.location_id, f.job_type_id,
       case when s.job_work_from_home is not null and s.job_no_degree_mention is not null
                 and s.job_health_insurance is not null
            then md5(concat_ws('-', cast(s.job_work_from_home as varchar), cast(s.job_no_degree_mention as varchar),
                               cast(s.job_health_insurance as varchar))) end as job_attributes_id,
       cast(f.job_posted_date as date) as date_key, f.salary_year_avg, f.salary_hour_avg, 1 as job_count
from fact_jobs f join staged s on f.raw_id = s.raw_id
"""

SALARY_BY_TITLE_SQL = STAGED_POSTINGS_CTE + """
select job_title_short, cast(count(*) as bigint) as n_postings, cast(count(salary_year_avg) as bigint) as n_with_salary,
       avg(salary_year_avg) as avg_salary_year, min(salary_year_avg) as min_salary_year,
       max(salary_year_avg) as max_salary_year
from fact_jobs group by job_title_short
"""

REMOTE_SHARE_BY_TITLE_SQL = STAGED_POSTINGS_CTE + """
select job_title_short, cast(count(*) as bigint) as n_postings,
       cast(count(*) filter (where job_work_from_home) as bigint) as n_remote,
       count(*) filter (where job_work_from_home) / count(*) as remote_share
from staged group by job_title_short
"""

JOB_BOARD_SHARE_SQL = STAGED_POSTINGS_CTE + """
select job_via, n_postings, n_postings / sum(n_postings) over () as share,
       cast(row_number() over (order by n_postings desc, job_via asc nulls last) as integer) as rank
from (select job_via, cast(count(*) as bigint) as n_postings from staged group by job_via) t
"""

POSTINGS_PER_COUNTRY_MONTH_SQL = STAGED_POSTINGS_CTE + """
select l.job_country as country, cast(date_trunc('month', f.job_posted_date) as date) as month,
       cast(count(*) as bigint) as n_postings, avg(f.salary_year_avg) as avg_salary_year
from fact_jobs f left join dim_locations l on f.location_id = l.location_id
group by 1, 2
"""

COMPANY_POSTINGS_BY_MONTH_SQL = STAGED_POSTINGS_CTE + """
select f.company_id, c.company_name, cast(date_trunc('month', f.job_posted_date) as date) as month,
       cast(count(*) as bigint) as n_postings
from fact_jobs f left join dim_companies c on f.company_id = c.company_id
where f.company_id is not null and f.job_posted_date is not null
group by 1, 2, 3
"""

COMPANY_NAME_VARIANTS_SQL = STAGED_POSTINGS_CTE + """
select case when company_name is null or company_name = ''
              or company_name_normalized like '%confidential%' or company_name_normalized like '%unknown%'
            then 'confidential' else company_name_normalized end as company_name_clean,
       company_name, cast(count(*) as bigint) as n_postings
from staged group by 1, 2
"""

LOCATION_COUNTRY_CONFLICTS_SQL = STAGED_POSTINGS_CTE + """
select l.job_location, s.source_country, l.job_country_clean, s.n_postings
from locations l
join (select job_location, min(job_country) as source_country, cast(count(*) as bigint) as n_postings
      from staged where job_location is not null group by 1) s using (job_location)
where l.job_country_clean is distinct from s.source_country
"""
