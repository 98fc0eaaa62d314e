SELECT 'job_ads' AS table_name, count(*) AS row_count FROM job_ads
UNION ALL SELECT 'skills', count(*) FROM skills
UNION ALL SELECT 'job_ad_skills', count(*) FROM job_ad_skills
