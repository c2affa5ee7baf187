-- Jobs, employers and pay by country, role and work type, with all subtotals.
WITH jobs AS (
    SELECT lower(rtrim(country, ' ')) AS country, role_id, lower(rtrim(work_type, ' ')) AS work_type,
           company_id, salary_min, salary_max
    FROM fact_job LEFT JOIN dim_location USING (location_id)
)
SELECT grouping(country, role_id, work_type)::INTEGER AS rolled_up, country, role_id, work_type,
       count(*) AS job_count, count(DISTINCT company_id) AS company_count,
       CAST((2 * sum((salary_min * 10000)::HUGEINT) * 100 + sign(sum(salary_min)) * count(salary_min))
            // (2 * count(salary_min)) AS DECIMAL(32,0)) * 0.000001 AS avg_salary_min,
       CAST((2 * sum((salary_max * 10000)::HUGEINT) * 100 + sign(sum(salary_max)) * count(salary_max))
            // (2 * count(salary_max)) AS DECIMAL(32,0)) * 0.000001 AS avg_salary_max
FROM jobs
GROUP BY CUBE (country, role_id, work_type)
HAVING count(*) > 0
