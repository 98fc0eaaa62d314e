SELECT job_id, title, employer_name, city, occupation, publication_date FROM job_ads
WHERE publication_date IS NOT NULL
ORDER BY publication_date DESC, job_id ASC NULLS LAST, title ASC NULLS LAST LIMIT 10
