-- The ten skills with the most links among one role's jobs in one country.
SELECT skill_id, skill_name, count(job_id) AS job_count,
       row_number() OVER (ORDER BY job_count DESC, skill_name, skill_id) AS demand_rank
FROM job_skill JOIN dim_skill USING (skill_id)
JOIN fact_job USING (job_id) JOIN dim_role USING (role_id) JOIN dim_location USING (location_id)
WHERE lower(rtrim(role_name, ' ')) = 'data engineer' AND lower(rtrim(country, ' ')) = 'veldoria'
GROUP BY skill_id, skill_name
QUALIFY demand_rank <= 10
