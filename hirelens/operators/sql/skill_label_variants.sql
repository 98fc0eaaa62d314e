WITH k AS (SELECT skill_id, skill_name, lower(trim(nfc_normalize(skill_name))) AS variant_key FROM skills)
SELECT variant_key, list_sort(list(DISTINCT skill_name)) AS variants, list_sort(list(CAST(skill_id AS BIGINT))) AS skill_ids,
       count(DISTINCT skill_name) AS variant_count
FROM k GROUP BY variant_key HAVING count(DISTINCT skill_name) >= 2
