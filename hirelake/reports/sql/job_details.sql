-- Every job with its five dimensions.
SELECT job_id, job_title, company_name, company_size, city, country, role_name, portal_name,
       full_date, experience, qualifications, salary_min, salary_max, work_type, preference,
       benefits, responsibilities, sentiment_score, sentiment_label
FROM fact_job
LEFT JOIN dim_company USING (company_id)
LEFT JOIN dim_location USING (location_id)
LEFT JOIN dim_role USING (role_id)
LEFT JOIN dim_portal USING (portal_id)
LEFT JOIN dim_date USING (date_id)
