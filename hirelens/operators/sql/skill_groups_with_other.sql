SELECT skill_group, count(DISTINCT job_id) AS job_count
FROM (SELECT job_id, coalesce(CASE
    WHEN lower(skill_name) LIKE '%python%' THEN 'Python'
    WHEN lower(skill_name) LIKE '%sql%' THEN 'SQL'
    WHEN lower(skill_name) LIKE '%azure%' THEN 'Azure'
    WHEN lower(skill_name) LIKE '%machine learning%' OR lower(skill_name) LIKE '%maskininlärning%' THEN 'Machine Learning'
  END, 'Other') AS skill_group FROM job_ad_skills) AS g
GROUP BY skill_group
ORDER BY job_count DESC, skill_group
