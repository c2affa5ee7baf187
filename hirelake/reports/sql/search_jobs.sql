-- The jobs found by each of the three saved searches.
SELECT search_name, job_id, job_title, company_name, city, country, role_name,
       salary_min, salary_max, work_type, sentiment_label
FROM (VALUES ('employer'), ('role_place'), ('portal')) AS searches(search_name), fact_job
LEFT JOIN dim_company USING (company_id)
LEFT JOIN dim_location USING (location_id)
LEFT JOIN dim_role USING (role_id)
LEFT JOIN dim_portal USING (portal_id)
WHERE CASE search_name
    WHEN 'employer' THEN lower(rtrim(company_name, ' ')) = 'zorvanth staffing'
        AND lower(rtrim(sentiment_label, ' ')) = 'positive'
    WHEN 'role_place' THEN lower(rtrim(role_name, ' ')) = 'data engineer'
        AND lower(rtrim(city, ' ')) = 'port quillam' AND lower(rtrim(country, ' ')) = 'veldoria'
    ELSE lower(rtrim(portal_name, ' ')) = 'tolvex jobs' AND lower(rtrim(work_type, ' ')) = 'remote'
END
