WITH d AS (
  SELECT CAST(unnest(generate_series(CAST(min(publication_date) AS DATE), CAST(max(publication_date) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM job_ads
), w AS (
  SELECT day, region, job_id, employer_name, city FROM d JOIN job_ads
  ON CAST(publication_date AS DATE) <= day AND CAST(publication_date AS DATE) > day - 28 WHERE region IS NOT NULL
), s AS (
  SELECT day, region, count(DISTINCT skill_id) AS skills FROM (SELECT DISTINCT day, region, job_id FROM w) JOIN job_ad_skills USING (job_id) GROUP BY day, region
)
SELECT day, region, CAST(count(DISTINCT job_id) AS DOUBLE) AS ads, CAST(count(DISTINCT employer_name) AS DOUBLE) AS employers,
  CAST(count(DISTINCT city) AS DOUBLE) AS cities, CAST(coalesce(any_value(skills), 0) AS DOUBLE) AS skills
FROM w LEFT JOIN s USING (day, region) GROUP BY day, region
