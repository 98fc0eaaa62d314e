SELECT 'job_ads' AS table_name, 'length:title' AS check_name, count(*) FILTER (WHERE (length(title) + length(regexp_replace(title, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 500) AS violations FROM job_ads
UNION ALL SELECT 'job_ads' AS table_name, 'length:employer_name' AS check_name, count(*) FILTER (WHERE (length(employer_name) + length(regexp_replace(employer_name, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 500) AS violations FROM job_ads
UNION ALL SELECT 'job_ads' AS table_name, 'length:city' AS check_name, count(*) FILTER (WHERE (length(city) + length(regexp_replace(city, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 200) AS violations FROM job_ads
UNION ALL SELECT 'job_ads' AS table_name, 'length:region' AS check_name, count(*) FILTER (WHERE (length(region) + length(regexp_replace(region, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 200) AS violations FROM job_ads
UNION ALL SELECT 'job_ads' AS table_name, 'length:country' AS check_name, count(*) FILTER (WHERE (length(country) + length(regexp_replace(country, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100) AS violations FROM job_ads
UNION ALL SELECT 'job_ads' AS table_name, 'length:occupation' AS check_name, count(*) FILTER (WHERE (length(occupation) + length(regexp_replace(occupation, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 300) AS violations FROM job_ads
UNION ALL SELECT 'job_ads' AS table_name, 'length:employment_type' AS check_name, count(*) FILTER (WHERE (length(employment_type) + length(regexp_replace(employment_type, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 300) AS violations FROM job_ads
UNION ALL SELECT 'job_ads' AS table_name, 'length:working_hours_type' AS check_name, count(*) FILTER (WHERE (length(working_hours_type) + length(regexp_replace(working_hours_type, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 200) AS violations FROM job_ads
UNION ALL SELECT 'job_ads' AS table_name, 'length:salary_type' AS check_name, count(*) FILTER (WHERE (length(salary_type) + length(regexp_replace(salary_type, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 300) AS violations FROM job_ads
UNION ALL SELECT 'job_ads' AS table_name, 'length:webpage_url' AS check_name, count(*) FILTER (WHERE (length(webpage_url) + length(regexp_replace(webpage_url, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 1000) AS violations FROM job_ads
UNION ALL SELECT 'skills' AS table_name, 'length:skill_name' AS check_name, count(*) FILTER (WHERE (length(skill_name) + length(regexp_replace(skill_name, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 500) AS violations FROM skills
UNION ALL SELECT 'job_ad_skills' AS table_name, 'length:skill_name' AS check_name, count(*) FILTER (WHERE (length(skill_name) + length(regexp_replace(skill_name, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 500) AS violations FROM job_ad_skills
UNION ALL SELECT 'job_ad_skills' AS table_name, 'length:skill_type' AS check_name, count(*) FILTER (WHERE (length(skill_type) + length(regexp_replace(skill_type, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100) AS violations FROM job_ad_skills
