-- The fact table after the complete postings are merged into it.
WITH complete AS (
    SELECT * FROM raw_postings
    WHERE job_id IS NOT NULL AND company_name IS NOT NULL AND city IS NOT NULL
      AND country IS NOT NULL AND role_name IS NOT NULL AND portal_name IS NOT NULL
),
sides AS (
    SELECT *,
           translate(left(salary_range, 255), '$Kk ', '') AS bare,
           nullif(strpos(bare, '-'), 0) AS hyphen,
           [CASE WHEN regexp_full_match(side, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                 THEN TRY_CAST(TRY_CAST(side AS DECIMAL(30,2)) * 1000 AS DECIMAL(18,2)) END
            FOR side IN [left(bare, hyphen - 1), substr(bare, hyphen + 1)]] AS bounds
    FROM complete
),
incoming AS (
    SELECT job_id, arg_max_null(posting_date, ingest_seq) AS posting_date,
           arg_max(left(job_title, 255), ingest_seq) AS job_title,
           arg_max(qualifications, ingest_seq) AS qualifications,
           arg_max(left(work_type, 100), ingest_seq) AS work_type,
           arg_max(regexp_replace(benefits, '[{}'']', '', 'g'), ingest_seq) AS benefits,
           arg_max(bounds[1], ingest_seq) AS salary_min,
           arg_max(bounds[2], ingest_seq) AS salary_max
    FROM sides GROUP BY job_id
)
SELECT job_id,
       CASE WHEN f.job_id IS NULL THEN 'inserted'
            WHEN i.job_id IS NULL THEN 'untouched' ELSE 'updated' END AS outcome,
       CASE WHEN i.job_id IS NULL THEN full_date ELSE posting_date END AS full_date,
       coalesce(i.job_title, f.job_title) AS job_title,
       coalesce(i.qualifications, f.qualifications) AS qualifications,
       coalesce(i.work_type, f.work_type) AS work_type,
       coalesce(i.benefits, f.benefits) AS benefits,
       coalesce(i.salary_min, f.salary_min) AS salary_min,
       coalesce(i.salary_max, f.salary_max) AS salary_max
FROM fact_job f LEFT JOIN dim_date USING (date_id) FULL JOIN incoming i USING (job_id)
