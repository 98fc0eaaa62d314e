SELECT skill_name, count(*) FILTER (WHERE skill_type = 'must_have') AS must_have,
       count(*) FILTER (WHERE skill_type = 'nice_to_have') AS nice_to_have
FROM job_ad_skills GROUP BY skill_name
ORDER BY must_have + nice_to_have DESC, skill_name
