SELECT DISTINCT occupation FROM job_ads WHERE occupation IS NOT NULL ORDER BY occupation
