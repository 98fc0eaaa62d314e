SELECT 'job_ad_skills' AS table_name, 'foreign_key:job_id' AS check_name,
  count(*) FILTER (WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM job_ads WHERE job_id IS NOT NULL)) AS violations
FROM job_ad_skills
UNION ALL SELECT 'job_ad_skills', 'foreign_key:skill_id',
  count(*) FILTER (WHERE skill_id IS NOT NULL AND skill_id NOT IN (SELECT skill_id FROM skills WHERE skill_id IS NOT NULL))
FROM job_ad_skills
