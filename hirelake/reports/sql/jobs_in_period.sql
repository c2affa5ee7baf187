-- The jobs of a date range and of a month.
WITH periods(search_name, first_day, last_day) AS (
    VALUES ('date_range', DATE '2023-03-15', DATE '2023-06-14'),
           ('year_month', DATE '2022-11-01', DATE '2022-11-30')
)
SELECT search_name, full_date, job_id, job_title, company_name, city, country, role_name,
       salary_min, salary_max, work_type, sentiment_label
FROM fact_job
JOIN dim_date USING (date_id)
JOIN periods ON full_date BETWEEN first_day AND last_day
LEFT JOIN dim_company USING (company_id)
LEFT JOIN dim_location USING (location_id)
LEFT JOIN dim_role USING (role_id)
