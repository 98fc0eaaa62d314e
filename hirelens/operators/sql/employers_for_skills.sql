SELECT count(DISTINCT employer_name) AS employer_count FROM job_ads
WHERE job_id IN (SELECT job_id FROM job_ad_skills WHERE skill_name IN ('Python', 'SQL'))
