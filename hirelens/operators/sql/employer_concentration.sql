WITH r AS (
  SELECT region, employer_name, job_id FROM job_ads
  WHERE job_id IS NOT NULL AND region IS NOT NULL AND employer_name IS NOT NULL
), t AS (SELECT region, count(DISTINCT job_id) AS ads FROM r GROUP BY region),
e AS (SELECT region, employer_name, count(DISTINCT job_id) AS n FROM r GROUP BY 1, 2)
SELECT t.region, t.ads, count(*) AS employers, max(e.n / t.ads) AS top_employer_share,
       sum((e.n / t.ads) * (e.n / t.ads)) AS hhi
FROM t JOIN e ON e.region = t.region GROUP BY t.region, t.ads
