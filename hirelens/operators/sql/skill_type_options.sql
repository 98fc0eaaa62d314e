SELECT DISTINCT skill_type FROM job_ad_skills WHERE skill_type IS NOT NULL ORDER BY skill_type
