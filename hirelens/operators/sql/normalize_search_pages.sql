SELECT 'job_ads' AS table_name, count(*) AS row_count FROM (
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
SELECT job_id, title, employer_name, city, region, country, occupation, publication_date, application_deadline, description, employment_type, working_hours_type, salary_type, webpage_url FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY source, pos, page_id) AS rn FROM v
) WHERE rn = 1
)
UNION ALL SELECT 'skills', count(DISTINCT skill_id) FROM (
WITH h AS (
  SELECT page_id, source, term, fetched_at, landed_at, unnest(hits) AS hit, CAST(unnest(range(len(hits))) AS INTEGER) AS pos
  FROM search_pages WHERE hits IS NOT NULL AND len(hits) > 0
), vh AS (
  SELECT CASE WHEN regexp_full_match(hit.id, '^\s*([+-]?[0-9]+)\s*$') THEN TRY_CAST(regexp_extract(hit.id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS job_id, hit FROM h WHERE hit IS NOT NULL
), lists AS (
  SELECT job_id, 'must_have' AS skill_type, hit.must_have.skills AS labels FROM vh WHERE job_id IS NOT NULL
  UNION ALL SELECT job_id, 'nice_to_have', hit.nice_to_have.skills FROM vh WHERE job_id IS NOT NULL
), e AS (
  SELECT job_id, skill_type, unnest(labels) AS entry FROM lists WHERE labels IS NOT NULL
), x AS (
  SELECT job_id, entry.label AS skill_name, skill_type FROM e WHERE entry IS NOT NULL AND entry.label IS NOT NULL AND entry.label <> ''
), d AS (SELECT DISTINCT job_id, skill_name, skill_type FROM x),
s AS (SELECT CAST(row_number() OVER (ORDER BY skill_name) AS INTEGER) AS skill_id, skill_name FROM (SELECT DISTINCT skill_name FROM d))
SELECT d.job_id, s.skill_id, d.skill_name, d.skill_type FROM d JOIN s ON s.skill_name = d.skill_name
)
UNION ALL SELECT 'job_ad_skills', count(*) FROM (
WITH h AS (
  SELECT page_id, source, term, fetched_at, landed_at, unnest(hits) AS hit, CAST(unnest(range(len(hits))) AS INTEGER) AS pos
  FROM search_pages WHERE hits IS NOT NULL AND len(hits) > 0
), vh AS (
  SELECT CASE WHEN regexp_full_match(hit.id, '^\s*([+-]?[0-9]+)\s*$') THEN TRY_CAST(regexp_extract(hit.id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS job_id, hit FROM h WHERE hit IS NOT NULL
), lists AS (
  SELECT job_id, 'must_have' AS skill_type, hit.must_have.skills AS labels FROM vh WHERE job_id IS NOT NULL
  UNION ALL SELECT job_id, 'nice_to_have', hit.nice_to_have.skills FROM vh WHERE job_id IS NOT NULL
), e AS (
  SELECT job_id, skill_type, unnest(labels) AS entry FROM lists WHERE labels IS NOT NULL
), x AS (
  SELECT job_id, entry.label AS skill_name, skill_type FROM e WHERE entry IS NOT NULL AND entry.label IS NOT NULL AND entry.label <> ''
), d AS (SELECT DISTINCT job_id, skill_name, skill_type FROM x),
s AS (SELECT CAST(row_number() OVER (ORDER BY skill_name) AS INTEGER) AS skill_id, skill_name FROM (SELECT DISTINCT skill_name FROM d))
SELECT d.job_id, s.skill_id, d.skill_name, d.skill_type FROM d JOIN s ON s.skill_name = d.skill_name
)
UNION ALL SELECT 'rejects', count(*) FROM (
WITH h AS (
  SELECT page_id, source, term, fetched_at, landed_at, unnest(hits) AS hit, CAST(unnest(range(len(hits))) AS INTEGER) AS pos
  FROM search_pages WHERE hits IS NOT NULL AND len(hits) > 0
), r AS (
  SELECT page_id, source, pos, hit.id AS raw_id,
    CASE WHEN hit IS NULL THEN 'null_hit'
         WHEN hit.id IS NULL OR regexp_replace(hit.id, '\s', '', 'g') = '' THEN 'missing_id'
         WHEN NOT regexp_full_match(hit.id, '^\s*([+-]?[0-9]+)\s*$') OR TRY_CAST(regexp_extract(hit.id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL THEN 'bad_id'
    END AS reason
  FROM h
)
SELECT * FROM r WHERE reason IS NOT NULL
)
