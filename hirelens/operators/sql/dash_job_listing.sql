WITH r AS (SELECT a.job_id, a.title, a.employer_name, a.city, a.region, a.occupation, a.publication_date,
         a.application_deadline, a.webpage_url, l.skill_id, l.skill_name, l.skill_type
  FROM job_ads AS a LEFT JOIN job_ad_skills AS l ON a.job_id = l.job_id)
SELECT DISTINCT title, employer_name, city, occupation, publication_date, application_deadline, webpage_url
FROM r ORDER BY publication_date DESC NULLS LAST
