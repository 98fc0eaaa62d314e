WITH g AS (
  SELECT employer_name, city, region, count(DISTINCT job_id) AS job_count
  FROM job_ads WHERE employer_name IS NOT NULL GROUP BY 1, 2, 3
), s AS (
  SELECT a.employer_name, a.city, a.region, l.skill_name, count(DISTINCT a.job_id) AS n
  FROM job_ads AS a JOIN job_ad_skills AS l ON a.job_id = l.job_id
  WHERE a.employer_name IS NOT NULL GROUP BY 1, 2, 3, 4
), r AS (
  SELECT *, row_number() OVER (PARTITION BY employer_name, city, region ORDER BY n DESC, skill_name) AS rn FROM s
), t AS (
  SELECT employer_name, city, region, string_agg(skill_name, ', ' ORDER BY rn) AS top_skills
  FROM r WHERE rn <= 3 GROUP BY 1, 2, 3
)
SELECT g.employer_name, g.city, g.region, g.job_count, t.top_skills
FROM g LEFT JOIN t ON g.employer_name IS NOT DISTINCT FROM t.employer_name
  AND g.city IS NOT DISTINCT FROM t.city AND g.region IS NOT DISTINCT FROM t.region
