WITH h AS (
  SELECT landed_at, unnest(hits) AS hit FROM search_pages WHERE hits IS NOT NULL AND len(hits) > 0
), v AS (
  SELECT landed_at, hit FROM h WHERE hit IS NOT NULL AND CASE WHEN regexp_full_match(hit.id, '^\s*([+-]?[0-9]+)\s*$') THEN TRY_CAST(regexp_extract(hit.id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END IS NOT NULL
), e AS (
  SELECT landed_at, unnest(hit.must_have.skills) AS entry FROM v
  UNION ALL SELECT landed_at, unnest(hit.nice_to_have.skills) FROM v
), n AS (
  SELECT entry.label AS skill_name, CAST(min(landed_at) AS DATE) AS added_on FROM e
  WHERE entry.label <> '' AND entry.label NOT IN (SELECT skill_name FROM skills) GROUP BY 1
)
SELECT skill_id, skill_name, CAST(NULL AS DATE) AS added_on FROM skills
UNION ALL
SELECT (SELECT coalesce(max(skill_id), 0) FROM skills) + row_number() OVER (ORDER BY added_on, skill_name), skill_name, added_on FROM n
