WITH h AS (
  SELECT page_id, source, term, fetched_at, landed_at, unnest(hits) AS hit, CAST(unnest(range(len(hits))) AS INTEGER) AS pos
  FROM search_pages WHERE hits IS NOT NULL AND len(hits) > 0
), r AS (
  SELECT page_id, source, pos, hit.id AS raw_id,
    CASE WHEN hit IS NULL THEN 'null_hit'
         WHEN hit.id IS NULL OR regexp_replace(hit.id, '\s', '', 'g') = '' THEN 'missing_id'
         WHEN NOT regexp_full_match(hit.id, '^\s*([+-]?[0-9]+)\s*$') OR TRY_CAST(regexp_extract(hit.id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL THEN 'bad_id'
    END AS reason
  FROM h
)
SELECT * FROM r WHERE reason IS NOT NULL
