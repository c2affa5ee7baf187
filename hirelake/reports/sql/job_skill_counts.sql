-- The links of every job.
SELECT job_id, (SELECT count(*) FROM job_skill c WHERE c.job_id = f.job_id) AS skill_count
FROM fact_job f
