-- The jobs and mean salary bounds of each portal.
SELECT portal_id, portal_name,
       count(*) AS job_count,
       CAST((2 * sum((salary_min * 10000)::HUGEINT) * 100 + sign(sum(salary_min)) * count(salary_min))
            // (2 * count(salary_min)) AS DECIMAL(32,0)) * 0.000001 AS avg_salary_min,
       CAST((2 * sum((salary_max * 10000)::HUGEINT) * 100 + sign(sum(salary_max)) * count(salary_max))
            // (2 * count(salary_max)) AS DECIMAL(32,0)) * 0.000001 AS avg_salary_max
FROM fact_job JOIN dim_portal USING (portal_id)
GROUP BY portal_id, portal_name
