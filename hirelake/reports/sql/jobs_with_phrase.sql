-- The jobs that have one key phrase.
SELECT job_id, job_title, company_name, city, country, role_name,
       salary_min, salary_max, work_type, sentiment_label
FROM fact_job
LEFT JOIN dim_company USING (company_id)
LEFT JOIN dim_location USING (location_id)
LEFT JOIN dim_role USING (role_id)
WHERE job_id IN (SELECT job_id FROM job_key_phrase
                 WHERE lower(rtrim(phrase, ' ')) = 'fair hiring policy')
