SELECT concat_ws(',', CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(city) = 0 THEN 'city' END,
    CASE WHEN grouping(occupation) = 0 THEN 'occupation' END, CASE WHEN grouping(employment_type) = 0 THEN 'employment_type' END) AS grouped_by,
  region, city, occupation, employment_type, count(DISTINCT job_id) AS ads, count(DISTINCT employer_name) AS employers
FROM job_ads GROUP BY CUBE (region, city, occupation, employment_type)
