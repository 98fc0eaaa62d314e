SELECT a.job_id, a.title, a.employer_name, a.city, a.region, a.country, a.occupation, a.publication_date, a.application_deadline, a.description, a.employment_type, a.working_hours_type, a.salary_type, a.webpage_url, l.skill_id, l.skill_name, l.skill_type
FROM job_ads AS a JOIN job_ad_skills AS l ON a.job_id = l.job_id
