-- Salary means and extremes per location. Means are taken in whole millionths, to be exact.
SELECT location_id, city, country,
       CAST((2 * sum((salary_min * 10000)::HUGEINT) * 100 + sign(sum(salary_min)) * count(salary_min))
            // (2 * count(salary_min)) AS DECIMAL(32,0)) * 0.000001 AS avg_salary_min,
       CAST((2 * sum((salary_max * 10000)::HUGEINT) * 100 + sign(sum(salary_max)) * count(salary_max))
            // (2 * count(salary_max)) AS DECIMAL(32,0)) * 0.000001 AS avg_salary_max,
       min(salary_min) AS min_salary, max(salary_max) AS max_salary, count(*) AS job_count
FROM fact_job JOIN dim_location USING (location_id)
GROUP BY location_id, city, country
