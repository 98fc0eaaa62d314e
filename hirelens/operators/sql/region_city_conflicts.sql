SELECT city, count(DISTINCT region) AS region_count, list_sort(list(DISTINCT region)) AS regions, count(*) AS job_count
FROM job_ads WHERE city IS NOT NULL AND region IS NOT NULL
GROUP BY city HAVING count(DISTINCT region) >= 2
