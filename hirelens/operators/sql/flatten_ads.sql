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
)
SELECT page_id, source, pos, id, title, employer_name, city, region, country, occupation, publication_date,
       application_deadline, description, employment_type, working_hours_type, salary_type, webpage_url FROM f
