"""Reference SQL (DuckDB dialect) for warehouse models that plain SQL can state.

Each constant is a complete query over tables registered under their names
(``job_export``, ``accepted_values``). Tests run them in DuckDB and compare
with the Spark jobs. Models that depend on Python-literal repair (skill
arrays and maps) have no SQL here.
"""

from __future__ import annotations

from jobmart.functions.keys import SURROGATE_NULL
from jobmart.functions.text import MISSING_TOKENS
from jobmart.schemas import EXPORT_TEXT_COLUMNS

_NULL_KEY = SURROGATE_NULL
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_NULLED = ",\n    ".join(
    f"case when {c} in ({_TOKENS}) then null else {c} end as {c}" for c in EXPORT_TEXT_COLUMNS
)

# The export with missing tokens nulled, dense ids in line order, and staging.
STAGED_POSTINGS_CTE = f"""
with nulled as (
  select line_no,
    {_NULLED}
  from job_export
),
raw as (
  select row_number() over (order by line_no) as id, * from nulled
),
typed as (
  select id as raw_id, job_title_short, job_title, job_location, job_country, search_location,
    company_name, lower(trim(company_name, ' ')) as company_name_normalized, job_via,
    job_schedule_type,
    cast(job_work_from_home as boolean) as job_work_from_home,
    cast(job_no_degree_mention as boolean) as job_no_degree_mention,
    cast(job_health_insurance as boolean) as job_health_insurance,
    cast(job_posted_date as timestamp) as job_posted_date,
    timestamp '2024-01-01 00:00:00' as ingestion_date,
    salary_rate,
    cast(nullif(salary_year_avg, '') as double) as salary_year_avg,
    cast(nullif(salary_hour_avg, '') as double) as salary_hour_avg
  from raw where job_title is not null
),
staged as (
  select * exclude (rn) from (
    select *, row_number() over (
      partition by job_title, company_name, job_posted_date, job_location order by raw_id) as rn
    from typed) where rn = 1
),
companies as (
  select company_name_clean, min(company_name) as display_name, count(*) as job_count
  from (
    select case when company_name is null or company_name = ''
                  or company_name_normalized like '%confidential%'
                  or company_name_normalized like '%unknown%'
                then 'confidential' else company_name_normalized end as company_name_clean,
           company_name
    from staged) c
  group by company_name_clean
),
locations as (
  select job_location,
    case
      when job_location = 'Anywhere' then 'Remote'
      when regexp_matches(job_location, ',\\s*(AL|AK|AZ|AR|CA|CO|CT|DE|FL|GA|HI|ID|IL|IN|IA|KS|KY|LA|ME|MD|MA|MI|MN|MS|MO|MT|NE|NV|NH|NJ|NM|NY|NC|ND|OH|OK|OR|PA|RI|SC|SD|TN|TX|UT|VT|VA|WA|WV|WI|WY|DC)$', 'i')
           and not regexp_matches(job_location, '\\n$') then 'United States'
      when lower(job_location) like '%germany%' then 'Germany'
      when lower(job_location) like '%france%' then 'France'
      when lower(job_location) like '%spain%' then 'Spain'
      when lower(job_location) like '%india%' then 'India'
      when lower(job_location) like '%united kingdom%' then 'United Kingdom'
      when lower(job_location) like '%, uk' then 'United Kingdom'
      when lower(job_location) like '%canada%' then 'Canada'
      when lower(job_location) like '%australia%' then 'Australia'
      when lower(job_location) like '%netherlands%' then 'Netherlands'
      when lower(job_location) like '%poland%' then 'Poland'
      when lower(job_location) like '%brazil%' then 'Brazil'
      when lower(job_location) like '%singapore%' then 'Singapore'
      when source_country = 'Sudan' and lower(job_location) not like '%sudan%' then null
      else source_country
    end as job_country_clean
  from (select job_location, min(job_country) as source_country
        from staged where job_location is not null group by job_location) l
),
dim_companies as (
  select md5(coalesce(company_name_clean, '{_NULL_KEY}')) as company_id,
         company_name_clean as company_name, display_name, job_count
  from companies where company_name_clean is not null
),
dim_locations as (
  select md5(coalesce(job_location, '{_NULL_KEY}')) as location_id,
         job_location, job_country_clean as job_country
  from locations
),
dim_job_types as (
  select md5(concat_ws('-',
           coalesce(cast(job_schedule_type as varchar), '{_NULL_KEY}'),
           coalesce(cast(job_work_from_home as varchar), '{_NULL_KEY}'),
           coalesce(cast(job_no_degree_mention as varchar), '{_NULL_KEY}'),
           coalesce(cast(job_health_insurance as varchar), '{_NULL_KEY}'))) as job_type_id,
         job_schedule_type as schedule_type, job_work_from_home as work_from_home,
         job_no_degree_mention as no_degree_mention, job_health_insurance as health_insurance
  from (select distinct job_schedule_type, job_work_from_home, job_no_degree_mention, job_health_insurance
        from staged) d
),
fact_jobs as (
  select md5(cast(s.raw_id as varchar)) as job_id, s.raw_id, c.company_id,
         case when s.job_location is not null then md5(s.job_location) end as location_id,
         t.job_type_id, s.job_title_short, s.job_title, s.job_via, s.salary_rate,
         s.salary_year_avg, s.salary_hour_avg, s.job_posted_date, s.ingestion_date
  from staged s
  left join dim_companies c on s.company_name_normalized = c.company_name
  left join dim_job_types t on s.job_schedule_type = t.schedule_type
    and s.job_work_from_home = t.work_from_home and s.job_no_degree_mention = t.no_degree_mention
    and s.job_health_insurance = t.health_insurance
)
"""

COMPANIES_DEDUPED_SQL = STAGED_POSTINGS_CTE + "select company_name_clean, display_name, job_count from companies"
LOCATIONS_DEDUPED_SQL = STAGED_POSTINGS_CTE + "select job_location, job_country_clean from locations"
DIM_COMPANIES_SQL = STAGED_POSTINGS_CTE + "select * from dim_companies"
DIM_LOCATIONS_SQL = STAGED_POSTINGS_CTE + "select * from dim_locations"
DIM_JOB_TYPES_SQL = STAGED_POSTINGS_CTE + "select * from dim_job_types"
FACT_JOBS_SQL = STAGED_POSTINGS_CTE + "select * from fact_jobs"

EXPORT_HEAD_SQL = STAGED_POSTINGS_CTE.replace("with nulled as", "with nulled as", 1) + (
    "select line_no, " + ", ".join(EXPORT_TEXT_COLUMNS) + " from nulled order by line_no limit 5"
)
