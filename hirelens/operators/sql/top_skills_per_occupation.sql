WITH p AS (
  SELECT a.occupation, l.skill_name, count(DISTINCT a.job_id) AS job_count
  FROM job_ads AS a JOIN job_ad_skills AS l ON a.job_id = l.job_id WHERE a.occupation IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT occupation, CAST(row_number() OVER (PARTITION BY occupation ORDER BY job_count DESC, skill_name) AS INTEGER) AS skill_rank,
         skill_name, job_count FROM p
)
SELECT * FROM r WHERE skill_rank <= 10
