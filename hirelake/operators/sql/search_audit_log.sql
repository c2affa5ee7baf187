-- The fact table's audit entries of one month, numbered among those of its dimensions.
WITH complete AS (
    SELECT * FROM raw_postings
    WHERE job_id IS NOT NULL AND company_name IS NOT NULL AND city IS NOT NULL
      AND country IS NOT NULL AND role_name IS NOT NULL AND portal_name IS NOT NULL
),
entries AS (
    SELECT sum(5 + (posting_date IS NOT NULL)::INTEGER) OVER (ORDER BY ingest_seq)::BIGINT AS log_id,
           'fact_job' AS table_name,
           CASE WHEN f.job_id IS NULL AND ingest_seq = min(ingest_seq) OVER (PARTITION BY job_id)
                THEN 'INSERT' ELSE 'UPDATE' END AS operation,
           job_id AS record_id, 'loader' AS changed_by, received_at AS changed_at
    FROM complete LEFT JOIN fact_job f USING (job_id)
)
SELECT * FROM entries
WHERE changed_at >= TIMESTAMP '2024-03-10 12:00:00' AND changed_at < TIMESTAMP '2024-04-10 12:00:00'
