SELECT occupation, count(DISTINCT job_id) AS open_ads FROM job_ads
WHERE job_id IS NOT NULL AND occupation IS NOT NULL
  AND publication_date <= TIMESTAMP '2025-06-01 00:00:00' AND TIMESTAMP '2025-06-01 00:00:00' <= application_deadline
GROUP BY occupation ORDER BY open_ads DESC, occupation
