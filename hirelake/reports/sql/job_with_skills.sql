-- Each job's skills as one sorted text.
SELECT job_id, job_title,
       string_agg(skill_name, ', ' ORDER BY lower(skill_name), skill_name) AS skills_list,
       count(*) AS skill_count
FROM fact_job JOIN job_skill USING (job_id) JOIN dim_skill USING (skill_id)
GROUP BY job_id, job_title
