SELECT 'job_ads' AS table_name, count(*) AS row_count, 14 AS column_count FROM job_ads
UNION ALL SELECT 'skills', count(*), 2 FROM skills
UNION ALL SELECT 'job_ad_skills', count(*), 4 FROM job_ad_skills
