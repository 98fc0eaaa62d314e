SELECT a.employer_name, l.skill_name, count(DISTINCT a.job_id) AS job_count
FROM job_ads AS a JOIN job_ad_skills AS l ON a.job_id = l.job_id WHERE a.employer_name IS NOT NULL GROUP BY 1, 2
