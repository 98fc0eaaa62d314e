SELECT 'job_ads' AS table_name, 'not_null:job_id' AS check_name, count(*) FILTER (WHERE job_id IS NULL) AS violations FROM job_ads
UNION ALL SELECT 'skills', 'not_null:skill_id', count(*) FILTER (WHERE skill_id IS NULL) FROM skills
UNION ALL SELECT 'skills', 'not_null:skill_name', count(*) FILTER (WHERE skill_name IS NULL) FROM skills
UNION ALL SELECT 'job_ad_skills', 'not_null:job_id', count(*) FILTER (WHERE job_id IS NULL) FROM job_ad_skills
UNION ALL SELECT 'job_ad_skills', 'not_null:skill_id', count(*) FILTER (WHERE skill_id IS NULL) FROM job_ad_skills
UNION ALL SELECT 'job_ad_skills', 'not_null:skill_type', count(*) FILTER (WHERE skill_type IS NULL) FROM job_ad_skills
