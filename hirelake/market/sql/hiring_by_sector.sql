-- Jobs, employers and pay per sector and size of employer.
WITH companies AS (
    SELECT company_id,
           CASE WHEN json_valid(company_profile) THEN
               CASE WHEN json_type(company_profile, '$.Sector') = 'VARCHAR'
                    THEN lower(trim(company_profile ->> 'Sector', ' ')) END
           END AS stated,
           CASE WHEN company_size >= 250 THEN 'large' WHEN company_size >= 50 THEN 'medium'
                WHEN company_size >= 1 THEN 'small' ELSE 'unknown' END AS size_band
    FROM dim_company
)
SELECT coalesce(nullif(stated, ''), 'unknown') AS sector, size_band,
       count(*) AS job_count, count(DISTINCT company_id) AS company_count,
       CAST((2 * sum((salary_max * 10000)::HUGEINT) * 100 + sign(sum(salary_max)) * count(salary_max))
            // (2 * count(salary_max)) AS DECIMAL(32,0)) * 0.000001 AS avg_salary_max
FROM fact_job JOIN companies USING (company_id)
GROUP BY sector, size_band
