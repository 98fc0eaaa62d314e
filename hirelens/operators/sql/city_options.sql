SELECT DISTINCT city FROM job_ads WHERE city IS NOT NULL ORDER BY city
