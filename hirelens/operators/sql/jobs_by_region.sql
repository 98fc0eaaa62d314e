SELECT region, count(DISTINCT job_id) AS job_count FROM job_ads WHERE region IS NOT NULL
GROUP BY region ORDER BY job_count DESC, region
