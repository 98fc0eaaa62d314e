SELECT CAST(publication_date AS DATE) AS publication_day, count(DISTINCT job_id) AS job_count
FROM job_ads WHERE publication_date IS NOT NULL GROUP BY 1 ORDER BY 1
