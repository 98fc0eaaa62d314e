WITH c AS (SELECT skill_name, count(*) AS n FROM job_ad_skills GROUP BY skill_name)
SELECT (SELECT count(*) FROM job_ad_skills) AS skill_mentions,
       (SELECT count(DISTINCT skill_id) FROM skills) AS unique_skills,
       (SELECT skill_name FROM c ORDER BY n DESC, skill_name LIMIT 1) AS top_skill
