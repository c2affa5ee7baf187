-- The mentions of organisations.
SELECT job_id, job_title, entity_name, entity_type, confidence
FROM fact_job JOIN job_entity USING (job_id)
WHERE lower(rtrim(entity_type, ' ')) = 'organization'
