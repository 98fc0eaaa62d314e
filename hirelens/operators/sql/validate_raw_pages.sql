WITH h AS (
  SELECT page_id, source, term, fetched_at, landed_at, unnest(hits) AS hit, CAST(unnest(range(len(hits))) AS INTEGER) AS pos
  FROM search_pages WHERE hits IS NOT NULL AND len(hits) > 0
), nn AS (SELECT hit FROM h WHERE hit IS NOT NULL),
r AS (
  SELECT CASE WHEN hit IS NULL THEN 'null_hit'
         WHEN hit.id IS NULL OR regexp_replace(hit.id, '\s', '', 'g') = '' THEN 'missing_id'
         WHEN NOT regexp_full_match(hit.id, '^\s*([+-]?[0-9]+)\s*$') OR TRY_CAST(regexp_extract(hit.id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL THEN 'bad_id'
    END AS reason FROM h
), d AS (
  SELECT hit.publication_date AS pt, hit.application_deadline AS dt,
         CASE WHEN regexp_full_match(hit.publication_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(?:Z|[+-][0-9]{2}:[0-9]{2})?\s*$') THEN TRY_CAST(regexp_extract(hit.publication_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(?:Z|[+-][0-9]{2}:[0-9]{2})?\s*$', 1) || ' ' || coalesce(nullif(regexp_extract(hit.publication_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(?:Z|[+-][0-9]{2}:[0-9]{2})?\s*$', 2), ''), '00:00:00') AS TIMESTAMP) END AS p, CASE WHEN regexp_full_match(hit.application_deadline, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(?:Z|[+-][0-9]{2}:[0-9]{2})?\s*$') THEN TRY_CAST(regexp_extract(hit.application_deadline, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(?:Z|[+-][0-9]{2}:[0-9]{2})?\s*$', 1) || ' ' || coalesce(nullif(regexp_extract(hit.application_deadline, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(?:Z|[+-][0-9]{2}:[0-9]{2})?\s*$', 2), ''), '00:00:00') AS TIMESTAMP) END AS dl,
         coalesce(len(list_filter(hit.must_have.skills, lambda e: e IS NULL OR e.label IS NULL OR e.label = '')), 0)
       + coalesce(len(list_filter(hit.nice_to_have.skills, lambda e: e IS NULL OR e.label IS NULL OR e.label = '')), 0) AS empty_labels
  FROM nn
)
SELECT 'hits_null' AS check_name, count(*) FILTER (WHERE hits IS NULL) AS violations FROM search_pages
UNION ALL SELECT 'hits_empty', count(*) FILTER (WHERE len(hits) = 0) FROM search_pages
UNION ALL SELECT 'null_hit', count(*) FILTER (WHERE reason = 'null_hit') FROM r
UNION ALL SELECT 'missing_id', count(*) FILTER (WHERE reason = 'missing_id') FROM r
UNION ALL SELECT 'bad_id', count(*) FILTER (WHERE reason = 'bad_id') FROM r
UNION ALL SELECT 'bad_publication_date', count(*) FILTER (WHERE pt IS NOT NULL AND pt <> '' AND p IS NULL) FROM d
UNION ALL SELECT 'bad_deadline', count(*) FILTER (WHERE dt IS NOT NULL AND dt <> '' AND dl IS NULL) FROM d
UNION ALL SELECT 'deadline_before_publication', count(*) FILTER (WHERE p IS NOT NULL AND dl IS NOT NULL AND dl < p) FROM d
UNION ALL SELECT 'empty_label', CAST(coalesce(sum(empty_labels), 0) AS BIGINT) FROM d
