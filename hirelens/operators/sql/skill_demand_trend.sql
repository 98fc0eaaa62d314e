WITH a AS (
  SELECT job_id, CAST(date_trunc('week', publication_date) AS DATE) AS week FROM job_ads
  WHERE job_id IS NOT NULL AND publication_date IS NOT NULL
), w AS (SELECT week, count(DISTINCT job_id) AS week_ads FROM a GROUP BY week),
g AS (
  SELECT week, skill_group, count(DISTINCT job_id) AS job_count FROM (
    SELECT a.week, a.job_id, CASE
    WHEN lower(l.skill_name) LIKE '%python%' THEN 'Python'
    WHEN lower(l.skill_name) LIKE '%sql%' THEN 'SQL'
    WHEN lower(l.skill_name) LIKE '%azure%' THEN 'Azure'
    WHEN lower(l.skill_name) LIKE '%machine learning%' OR lower(l.skill_name) LIKE '%maskininlärning%' THEN 'Machine Learning'
  END AS skill_group
    FROM a JOIN job_ad_skills AS l ON a.job_id = l.job_id
  ) AS x WHERE skill_group IS NOT NULL GROUP BY 1, 2
)
SELECT g.week, g.skill_group, g.job_count, w.week_ads, g.job_count / w.week_ads AS share
FROM g JOIN w ON g.week = w.week
