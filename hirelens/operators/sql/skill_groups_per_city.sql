SELECT city, skill_group, count(DISTINCT job_id) AS job_count FROM (
  SELECT a.city, a.job_id, CASE
    WHEN lower(l.skill_name) LIKE '%python%' THEN 'Python'
    WHEN lower(l.skill_name) LIKE '%sql%' THEN 'SQL'
    WHEN lower(l.skill_name) LIKE '%azure%' THEN 'Azure'
    WHEN lower(l.skill_name) LIKE '%machine learning%' OR lower(l.skill_name) LIKE '%maskininlärning%' THEN 'Machine Learning'
  END AS skill_group
  FROM job_ads AS a JOIN job_ad_skills AS l ON a.job_id = l.job_id WHERE a.city IS NOT NULL
) AS g WHERE skill_group IS NOT NULL GROUP BY 1, 2
