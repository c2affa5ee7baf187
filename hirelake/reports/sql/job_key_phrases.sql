-- Every key phrase with its job's title.
SELECT job_id, job_title, phrase, source_field FROM fact_job JOIN job_key_phrase USING (job_id)
