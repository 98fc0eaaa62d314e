WITH r AS (
  SELECT * FROM job_ads WHERE job_id IS NOT NULL AND occupation IS NOT NULL AND salary_type IS NOT NULL
), p AS (SELECT occupation, salary_type, count(DISTINCT job_id) AS job_count FROM r GROUP BY 1, 2),
t AS (SELECT occupation, count(DISTINCT job_id) AS occupation_ads FROM r GROUP BY 1)
SELECT p.occupation, p.salary_type, p.job_count, t.occupation_ads, p.job_count / t.occupation_ads AS share
FROM p JOIN t ON p.occupation = t.occupation
