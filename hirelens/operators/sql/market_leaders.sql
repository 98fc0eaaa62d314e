WITH s AS (
  SELECT 'employer_name' AS dimension, employer_name AS value, job_id FROM job_ads
  UNION ALL SELECT 'city', city, job_id FROM job_ads
  UNION ALL SELECT 'region', region, job_id FROM job_ads
), c AS (
  SELECT dimension, value, count(DISTINCT job_id) AS job_count FROM s WHERE value IS NOT NULL GROUP BY 1, 2
), b AS (
  SELECT dimension, value, job_count, row_number() OVER (PARTITION BY dimension ORDER BY job_count DESC, value) AS rn FROM c
), d AS (SELECT * FROM (VALUES ('employer_name', 0), ('city', 1), ('region', 2)) AS t(dimension, o))
SELECT d.dimension, b.value AS leader, coalesce(b.job_count, 0) AS job_count
FROM d LEFT JOIN b ON b.dimension = d.dimension AND b.rn = 1 ORDER BY d.o
