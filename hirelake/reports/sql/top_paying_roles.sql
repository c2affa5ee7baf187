-- The ten roles with the highest mean maximum salary.
SELECT role_id, role_name,
       CAST((2 * sum((salary_min * 10000)::HUGEINT) * 100 + sign(sum(salary_min)) * count(salary_min))
            // (2 * count(salary_min)) AS DECIMAL(32,0)) * 0.000001 AS avg_salary_min,
       CAST((2 * sum((salary_max * 10000)::HUGEINT) * 100 + sign(sum(salary_max)) * count(salary_max))
            // (2 * count(salary_max)) AS DECIMAL(32,0)) * 0.000001 AS avg_salary_max,
       min(salary_min) AS min_salary, max(salary_max) AS max_salary, count(*) AS job_count,
       row_number() OVER (ORDER BY avg_salary_max DESC NULLS LAST, role_name, role_id)::INTEGER
           AS pay_rank
FROM fact_job JOIN dim_role USING (role_id)
GROUP BY role_id, role_name
QUALIFY pay_rank <= 10
