SELECT job_id, nullif(title, '') AS title, nullif(employer_name, '') AS employer_name, nullif(city, '') AS city,
  nullif(region, '') AS region, nullif(country, '') AS country, nullif(occupation, '') AS occupation,
  publication_date, application_deadline, nullif(description, '') AS description,
  nullif(employment_type, '') AS employment_type, nullif(working_hours_type, '') AS working_hours_type,
  nullif(salary_type, '') AS salary_type, nullif(webpage_url, '') AS webpage_url
FROM job_ads
