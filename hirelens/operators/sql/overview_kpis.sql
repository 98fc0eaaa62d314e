SELECT count(DISTINCT job_id) AS total_job_ads, count(DISTINCT employer_name) AS unique_employers,
       count(DISTINCT city) AS unique_cities, count(DISTINCT occupation) AS unique_occupations,
       max(publication_date) AS latest_publication
FROM job_ads
