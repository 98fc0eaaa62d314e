WITH r AS (SELECT a.job_id, a.title, a.employer_name, a.city, a.region, a.occupation, a.publication_date,
         a.application_deadline, a.webpage_url, l.skill_id, l.skill_name, l.skill_type
  FROM job_ads AS a LEFT JOIN job_ad_skills AS l ON a.job_id = l.job_id),
k AS (
  SELECT count(DISTINCT job_id) AS total_job_ads, count(DISTINCT skill_id) AS total_unique_skills,
         count(DISTINCT employer_name) AS total_employers, count(DISTINCT city) AS total_cities FROM r)
SELECT 'kpis' AS panel, 'total_job_ads' AS label, total_job_ads AS n FROM k
UNION ALL SELECT 'kpis', 'total_unique_skills', total_unique_skills FROM k
UNION ALL SELECT 'kpis', 'total_employers', total_employers FROM k
UNION ALL SELECT 'kpis', 'total_cities', total_cities FROM k
UNION ALL SELECT * FROM (
  SELECT 'top_skills', skill_name, count(DISTINCT job_id) AS n FROM r WHERE skill_name IS NOT NULL
  GROUP BY skill_name ORDER BY n DESC, skill_name LIMIT 20)
UNION ALL SELECT 'jobs_by_city', city, count(DISTINCT job_id) FROM r WHERE city IS NOT NULL GROUP BY city
UNION ALL SELECT * FROM (
  SELECT 'jobs_by_employer', employer_name, count(DISTINCT job_id) AS n FROM r WHERE employer_name IS NOT NULL
  GROUP BY employer_name ORDER BY n DESC, employer_name LIMIT 20)
UNION ALL SELECT 'jobs_by_occupation', occupation, count(DISTINCT job_id) FROM r WHERE occupation IS NOT NULL GROUP BY occupation
UNION ALL SELECT 'skill_types', skill_type, count(*) FROM r WHERE skill_type IS NOT NULL GROUP BY skill_type
UNION ALL SELECT 'job_ads', 'rows', count(*) FROM (
  SELECT DISTINCT title, employer_name, city, occupation, publication_date, application_deadline, webpage_url FROM r)
