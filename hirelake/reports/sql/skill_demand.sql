-- All linked skills, ranked by their links.
SELECT skill_id, skill_name, count(job_id) AS job_count,
       row_number() OVER (ORDER BY job_count DESC, skill_name, skill_id) AS demand_rank
FROM job_skill JOIN dim_skill USING (skill_id)
GROUP BY skill_id, skill_name
