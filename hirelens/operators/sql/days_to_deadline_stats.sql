WITH d AS (
  SELECT occupation, (epoch_us(application_deadline) - epoch_us(publication_date)) / 1e6 / 86400.0 AS days FROM job_ads
  WHERE occupation IS NOT NULL AND publication_date IS NOT NULL AND application_deadline IS NOT NULL
)
SELECT occupation, count(*) FILTER (WHERE days >= 0) AS ads,
       avg(days) FILTER (WHERE days >= 0) AS avg_days, min(days) FILTER (WHERE days >= 0) AS min_days,
       max(days) FILTER (WHERE days >= 0) AS max_days, count(*) FILTER (WHERE days < 0) AS bad_rows
FROM d GROUP BY occupation
