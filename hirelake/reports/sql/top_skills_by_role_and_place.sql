-- The ten skills with the most links, per role and country.
WITH countries AS (
    SELECT location_id,
           arg_min(country, location_id) OVER (PARTITION BY lower(rtrim(country, ' '))) AS country
    FROM dim_location
)
SELECT role_id, role_name, country, skill_id, skill_name, count(*) AS job_count,
       row_number() OVER (PARTITION BY role_id, country
                          ORDER BY job_count DESC, skill_name, skill_id)::INTEGER AS demand_rank
FROM job_skill JOIN dim_skill USING (skill_id) JOIN fact_job USING (job_id)
JOIN dim_role USING (role_id) JOIN countries USING (location_id)
GROUP BY role_id, role_name, country, skill_id, skill_name
QUALIFY demand_rank <= 10
