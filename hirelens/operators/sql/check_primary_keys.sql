SELECT 'job_ads' AS table_name, 'primary_key' AS check_name,
  (SELECT count(*) FROM (SELECT job_id FROM job_ads WHERE job_id IS NOT NULL GROUP BY job_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'skills', 'primary_key',
  (SELECT count(*) FROM (SELECT skill_id FROM skills WHERE skill_id IS NOT NULL GROUP BY skill_id HAVING count(*) > 1))
UNION ALL SELECT 'job_ad_skills', 'primary_key',
  (SELECT count(*) FROM (SELECT job_id, skill_id, skill_type FROM job_ad_skills
     WHERE job_id IS NOT NULL AND skill_id IS NOT NULL AND skill_type IS NOT NULL
     GROUP BY 1, 2, 3 HAVING count(*) > 1))
