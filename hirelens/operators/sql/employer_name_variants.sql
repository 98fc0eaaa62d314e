WITH k AS (SELECT employer_name, lower(trim(nfc_normalize(employer_name))) AS variant_key FROM job_ads WHERE employer_name IS NOT NULL)
SELECT variant_key, list_sort(list(DISTINCT employer_name)) AS variants, count(DISTINCT employer_name) AS variant_count,
       count(*) AS job_count
FROM k GROUP BY variant_key HAVING count(DISTINCT employer_name) >= 2
