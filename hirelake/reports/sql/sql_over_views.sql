-- Each role's pay in one country beside its pay everywhere.
WITH jobs AS (
    SELECT role_id, salary_max, lower(rtrim(country, ' ')) = 'veldoria' AS is_local,
           CASE WHEN is_local THEN salary_max END AS local_max,
           (SELECT count(*) FROM job_skill c WHERE c.job_id = f.job_id) AS links
    FROM fact_job f LEFT JOIN dim_location USING (location_id)
)
SELECT role_id, role_name, count(*) FILTER (is_local) AS local_jobs,
       (sum(links) FILTER (is_local))::BIGINT AS local_skill_links,
       CAST((2 * sum((local_max * 10000)::HUGEINT) * 100 + sign(sum(local_max)) * count(local_max))
            // (2 * count(local_max)) AS DECIMAL(32,0)) * 0.000001 AS local_avg_salary_max,
       count(*) AS job_count,
       CAST((2 * sum((salary_max * 10000)::HUGEINT) * 100 + sign(sum(salary_max)) * count(salary_max))
            // (2 * count(salary_max)) AS DECIMAL(32,0)) * 0.000001 AS avg_salary_max
FROM jobs JOIN dim_role USING (role_id)
GROUP BY role_id, role_name
HAVING local_jobs > 0
