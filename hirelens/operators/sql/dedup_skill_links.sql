WITH h AS (
  SELECT page_id, source, term, fetched_at, landed_at, unnest(hits) AS hit, CAST(unnest(range(len(hits))) AS INTEGER) AS pos
  FROM search_pages WHERE hits IS NOT NULL AND len(hits) > 0
), vh AS (
  SELECT CASE WHEN regexp_full_match(hit.id, '^\s*([+-]?[0-9]+)\s*$') THEN TRY_CAST(regexp_extract(hit.id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS job_id, hit FROM h WHERE hit IS NOT NULL
), lists AS (
  SELECT job_id, 'must_have' AS skill_type, hit.must_have.skills AS labels FROM vh WHERE job_id IS NOT NULL
  UNION ALL SELECT job_id, 'nice_to_have', hit.nice_to_have.skills FROM vh WHERE job_id IS NOT NULL
), e AS (
  SELECT job_id, skill_type, unnest(labels) AS entry FROM lists WHERE labels IS NOT NULL
), x AS (
  SELECT job_id, entry.label AS skill_name, skill_type FROM e WHERE entry IS NOT NULL AND entry.label IS NOT NULL AND entry.label <> ''
)
SELECT DISTINCT job_id, skill_name, skill_type FROM x
