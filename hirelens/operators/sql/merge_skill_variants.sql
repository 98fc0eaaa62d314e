WITH spelled AS (
  SELECT skill_name, count(*) AS n,
    lower(regexp_replace(nfc_normalize(skill_name), '^\s+|\s+$', '', 'g')) AS variant_key
  FROM job_ad_skills WHERE skill_name IS NOT NULL GROUP BY skill_name
), chosen AS (
  SELECT skill_name, first_value(skill_name) OVER (PARTITION BY variant_key ORDER BY n DESC, skill_name) AS chosen
  FROM spelled
), merged AS (
  SELECT DISTINCT l.job_id, c.chosen AS skill_name, l.skill_type
  FROM job_ad_skills l LEFT JOIN chosen c ON l.skill_name = c.skill_name
)
SELECT job_id, CASE WHEN skill_name IS NOT NULL THEN dense_rank() OVER (ORDER BY skill_name NULLS LAST) END::INT AS skill_id, skill_name, skill_type
FROM merged
