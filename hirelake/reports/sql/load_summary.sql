-- The rows of the fact table and its child tables.
SELECT 'jobs' AS measure, count(*) AS row_count FROM fact_job
UNION ALL
SELECT 'skill_links' AS measure, count(*) AS row_count FROM job_skill
UNION ALL
SELECT 'key_phrases' AS measure, count(*) AS row_count FROM job_key_phrase
UNION ALL
SELECT 'entities' AS measure, count(*) AS row_count FROM job_entity
