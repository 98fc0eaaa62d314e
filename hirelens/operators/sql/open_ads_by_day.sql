WITH d AS (
  SELECT CAST(unnest(generate_series(CAST(min(publication_date) AS DATE), CAST(max(publication_date) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM job_ads
)
SELECT day, occupation, count(DISTINCT job_id) AS open_ads
FROM d JOIN job_ads ON publication_date <= day AND day <= application_deadline
WHERE job_id IS NOT NULL AND occupation IS NOT NULL GROUP BY day, occupation
