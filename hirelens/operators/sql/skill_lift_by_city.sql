WITH a AS (SELECT * FROM job_ads WHERE job_id IS NOT NULL),
i AS (SELECT a.job_id, a.city, l.skill_name FROM a JOIN job_ad_skills AS l ON a.job_id = l.job_id),
t AS (SELECT count(DISTINCT job_id) AS all_ads FROM a),
c AS (SELECT city, count(DISTINCT job_id) AS city_ads FROM a WHERE city IS NOT NULL GROUP BY city),
s AS (SELECT skill_name, count(DISTINCT job_id) AS skill_ads FROM i GROUP BY skill_name),
p AS (SELECT city, skill_name, count(DISTINCT job_id) AS pair_ads FROM i WHERE city IS NOT NULL GROUP BY 1, 2)
SELECT p.city, p.skill_name, p.pair_ads, c.city_ads, s.skill_ads,
       (p.pair_ads / c.city_ads) / (s.skill_ads / t.all_ads) AS lift
FROM p JOIN c ON p.city = c.city JOIN s ON p.skill_name = s.skill_name, t
WHERE p.pair_ads >= 10
