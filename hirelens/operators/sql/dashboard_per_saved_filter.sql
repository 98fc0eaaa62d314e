SELECT f.filter_id, count(DISTINCT r.job_id) AS total_job_ads, count(DISTINCT r.skill_id) AS total_unique_skills,
       count(DISTINCT r.employer_name) AS total_employers, count(DISTINCT r.city) AS total_cities
FROM saved_filters AS f
  LEFT JOIN (
    SELECT a.job_id, l.skill_id, a.employer_name, a.city, a.occupation, a.region, l.skill_type, l.skill_name
    FROM job_ads AS a LEFT JOIN job_ad_skills AS l ON a.job_id = l.job_id
  ) AS r
  ON (f.city IS NULL OR r.city = f.city)
 AND (f.skill_type IS NULL OR r.skill_type = f.skill_type)
 AND (f.occupation IS NULL OR r.occupation = f.occupation)
 AND (f.region IS NULL OR r.region = f.region)
 AND (f.employer_name IS NULL OR r.employer_name = f.employer_name)
 AND (f.skill_name IS NULL OR r.skill_name = f.skill_name)
GROUP BY f.filter_id ORDER BY f.filter_id
