-- What the warehouse holds.
SELECT 'jobs' AS measure, count(*) AS row_count FROM fact_job
UNION ALL
SELECT 'companies' AS measure, count(*) AS row_count FROM dim_company
UNION ALL
SELECT 'skills' AS measure, count(*) AS row_count FROM dim_skill
UNION ALL
SELECT 'locations' AS measure, count(*) AS row_count FROM dim_location
UNION ALL
SELECT 'skill_links' AS measure, count(*) AS row_count FROM job_skill
UNION ALL
SELECT 'key_phrases' AS measure, count(*) AS row_count FROM job_key_phrase
UNION ALL
SELECT 'entities' AS measure, count(*) AS row_count FROM job_entity
