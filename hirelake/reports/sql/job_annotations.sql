-- The skills, phrases and entities of one employer's jobs.
WITH wanted AS (
    SELECT job_id FROM fact_job JOIN dim_company USING (company_id)
    WHERE lower(rtrim(company_name, ' ')) = 'zorvanth staffing'
)
SELECT job_id, 'skill' AS kind, skill_name AS annotation, skill_category AS detail,
       NULL::DECIMAL(5,4) AS confidence
FROM wanted JOIN job_skill USING (job_id) JOIN dim_skill USING (skill_id)
UNION ALL
SELECT job_id, 'phrase', phrase, source_field, NULL FROM wanted JOIN job_key_phrase USING (job_id)
UNION ALL
SELECT job_id, 'entity', entity_name, entity_type, confidence
FROM wanted JOIN job_entity USING (job_id)
