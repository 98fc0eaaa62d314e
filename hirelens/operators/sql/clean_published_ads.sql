WITH v AS (
  UNPIVOT (SELECT employer_name, city, region, occupation FROM job_ads) ON employer_name, city, region, occupation INTO NAME name VALUE value
), u AS (
  SELECT name, value, first_value(value) OVER (PARTITION BY name, lower(trim(nfc_normalize(value))) ORDER BY n DESC, value) AS usual
  FROM (SELECT name, value, count(*) AS n FROM v GROUP BY name, value)
), r AS (
  SELECT a.* REPLACE (e.usual AS employer_name, c.usual AS city, g.usual AS region, o.usual AS occupation) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY application_deadline DESC NULLS LAST, publication_date DESC NULLS LAST,
      title NULLS LAST, employer_name NULLS LAST, city NULLS LAST, region NULLS LAST, country NULLS LAST, occupation NULLS LAST,
      description NULLS LAST, employment_type NULLS LAST, working_hours_type NULLS LAST, salary_type NULLS LAST, webpage_url NULLS LAST) AS rank
    FROM job_ads WHERE job_id IS NOT NULL) a
  LEFT JOIN u e ON e.name = 'employer_name' AND e.value = a.employer_name LEFT JOIN u c ON c.name = 'city' AND c.value = a.city
  LEFT JOIN u g ON g.name = 'region' AND g.value = a.region LEFT JOIN u o ON o.name = 'occupation' AND o.value = a.occupation
  WHERE rank = 1
), p AS (
  SELECT city, region AS usual_region FROM r WHERE city IS NOT NULL AND region IS NOT NULL GROUP BY city, region
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, region) = 1
)
SELECT job_id, title, employer_name, city, coalesce(region, usual_region) AS region, country, occupation, publication_date, application_deadline,
  description, employment_type, working_hours_type, salary_type, webpage_url FROM r LEFT JOIN p USING (city)
