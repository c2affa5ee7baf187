-- The mean salary bounds of the first ten roles by name.
SELECT row_number() OVER (ORDER BY role_name, role_id)::INTEGER AS list_rank, role_name,
       CAST((2 * sum((salary_min * 10000)::HUGEINT) * 100 + sign(sum(salary_min)) * count(salary_min))
            // (2 * count(salary_min)) AS DECIMAL(32,0)) * 0.000001 AS avg_salary_min,
       CAST((2 * sum((salary_max * 10000)::HUGEINT) * 100 + sign(sum(salary_max)) * count(salary_max))
            // (2 * count(salary_max)) AS DECIMAL(32,0)) * 0.000001 AS avg_salary_max,
       count(*) AS job_count
FROM fact_job JOIN dim_role USING (role_id)
GROUP BY role_id, role_name
QUALIFY list_rank <= 10
