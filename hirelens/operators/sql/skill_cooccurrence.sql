WITH d AS (SELECT DISTINCT job_id, skill_name FROM job_ad_skills WHERE job_id IS NOT NULL)
SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS ads
FROM d AS a JOIN d AS b ON a.job_id = b.job_id AND a.skill_name < b.skill_name
GROUP BY 1, 2 HAVING count(*) >= 5
