-- The jobs posted before July 2022, with the child rows that go with them.
SELECT job_id,
       (SELECT count(*) FROM job_skill c WHERE c.job_id = f.job_id) AS skill_links,
       (SELECT count(*) FROM job_key_phrase c WHERE c.job_id = f.job_id) AS key_phrases,
       (SELECT count(*) FROM job_entity c WHERE c.job_id = f.job_id) AS entities,
       concat('Job Deleted: ', left(job_title, 50)) AS details
FROM fact_job f JOIN dim_date USING (date_id)
WHERE full_date < DATE '2022-07-01'
