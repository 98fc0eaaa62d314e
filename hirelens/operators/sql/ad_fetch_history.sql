WITH h AS (
  SELECT page_id, source, term, fetched_at, landed_at, unnest(hits) AS hit, CAST(unnest(range(len(hits))) AS INTEGER) AS pos
  FROM search_pages WHERE hits IS NOT NULL AND len(hits) > 0
), f AS (
  SELECT page_id, source, pos, term, fetched_at, landed_at,
    nullif(hit.id, '') AS id, nullif(hit.headline, '') AS title, nullif(hit.employer.name, '') AS employer_name,
    nullif(hit.workplace_address.municipality, '') AS city, nullif(hit.workplace_address.region, '') AS region,
    nullif(hit.workplace_address.country, '') AS country, nullif(hit.occupation.label, '') AS occupation,
    nullif(hit.publication_date, '') AS publication_date, nullif(hit.application_deadline, '') AS application_deadline,
    nullif(hit.description.text, '') AS description, nullif(hit.employment_type.label, '') AS employment_type,
    nullif(hit.working_hours_type.label, '') AS working_hours_type, nullif(hit.salary_type.label, '') AS salary_type,
    nullif(hit.webpage_url, '') AS webpage_url
  FROM h WHERE hit IS NOT NULL
), c AS (
  SELECT page_id, source, pos, term, fetched_at, landed_at, CASE WHEN regexp_full_match(id, '^\s*([+-]?[0-9]+)\s*$') THEN TRY_CAST(regexp_extract(id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS job_id, title, employer_name, city, region, country,
    occupation, CASE WHEN regexp_full_match(publication_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(?:Z|[+-][0-9]{2}:[0-9]{2})?\s*$') THEN TRY_CAST(regexp_extract(publication_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(?:Z|[+-][0-9]{2}:[0-9]{2})?\s*$', 1) || ' ' || coalesce(nullif(regexp_extract(publication_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(?:Z|[+-][0-9]{2}:[0-9]{2})?\s*$', 2), ''), '00:00:00') AS TIMESTAMP) END AS publication_date, CASE WHEN regexp_full_match(application_deadline, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(?:Z|[+-][0-9]{2}:[0-9]{2})?\s*$') THEN TRY_CAST(regexp_extract(application_deadline, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(?:Z|[+-][0-9]{2}:[0-9]{2})?\s*$', 1) || ' ' || coalesce(nullif(regexp_extract(application_deadline, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(?:Z|[+-][0-9]{2}:[0-9]{2})?\s*$', 2), ''), '00:00:00') AS TIMESTAMP) END AS application_deadline,
    description, employment_type, working_hours_type, salary_type, webpage_url
  FROM f
), v AS (SELECT * FROM c WHERE job_id IS NOT NULL)
SELECT job_id, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at, count(*) AS fetch_count,
       count(DISTINCT term) AS term_count, count(DISTINCT title) AS title_versions
FROM v GROUP BY job_id
