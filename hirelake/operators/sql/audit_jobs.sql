-- One audit entry per posting applied to the fact table.
WITH complete AS (
    SELECT * FROM raw_postings
    WHERE job_id IS NOT NULL AND company_name IS NOT NULL AND city IS NOT NULL
      AND country IS NOT NULL AND role_name IS NOT NULL AND portal_name IS NOT NULL
),
applied AS (
    SELECT ingest_seq, job_id, received_at, p.job_title,
           f.job_id IS NULL AND row_number() OVER history = 1 AS creates,
           coalesce(last_value(left(p.work_type, 100) IGNORE NULLS) OVER history, f.work_type) AS held
    FROM complete p LEFT JOIN fact_job f USING (job_id)
    WINDOW history AS (PARTITION BY job_id ORDER BY ingest_seq)
)
SELECT row_number() OVER (ORDER BY ingest_seq) AS log_id, 'fact_job' AS table_name,
       CASE WHEN creates THEN 'INSERT' ELSE 'UPDATE' END AS operation,
       job_id AS record_id, 'loader' AS changed_by, received_at AS changed_at,
       CASE WHEN creates THEN concat('New Job Created: ', left(job_title, 50))
            ELSE concat('Job Updated. Status: ', held) END AS details
FROM applied
