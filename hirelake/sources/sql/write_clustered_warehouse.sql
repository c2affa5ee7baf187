-- The size of each posting month.
SELECT coalesce(strftime(full_date, '%Y-%m'), 'undated') AS posting_month, count(*) AS job_count,
       coalesce(sum(length(job_description)), 0)::BIGINT AS description_length,
       sum((SELECT count(*) FROM job_skill c WHERE c.job_id = f.job_id))::BIGINT AS skill_links,
       sum((SELECT count(*) FROM job_key_phrase c WHERE c.job_id = f.job_id))::BIGINT
           AS key_phrases,
       sum((SELECT count(*) FROM job_entity c WHERE c.job_id = f.job_id))::BIGINT AS entities
FROM fact_job f LEFT JOIN dim_date USING (date_id)
GROUP BY posting_month
