-- The progress of a load in monthly batches.
WITH lists AS (
    SELECT *,
           list_filter([trim(piece, ' ') FOR piece IN string_split(skills_string, ',')],
                       lambda piece: piece <> '') AS skills,
           coalesce(list_max([length(skill) FOR skill IN skills]) > 255, false) AS long_skill
    FROM raw_postings
),
checked AS (
    SELECT lists.*,
           lists.job_id IS NULL OR company_name IS NULL OR city IS NULL OR country IS NULL
           OR role_name IS NULL OR portal_name IS NULL OR long_skill
           OR coalesce(NOT isnan(latitude) AND abs(latitude) >= 999.9999995, false)
           OR coalesce(NOT isnan(longitude) AND abs(longitude) >= 999.9999995, false) AS refused
    FROM lists
),
accepted AS (SELECT * FROM checked WHERE NOT refused),
months AS (
    SELECT date_trunc('month', received_at)::DATE AS batch_month,
           count(*) AS postings, count(*) FILTER (refused) AS rejected
    FROM checked GROUP BY ALL
),
new_jobs AS (
    SELECT date_trunc('month', min(received_at))::DATE AS first_month
    FROM accepted ANTI JOIN fact_job USING (job_id) GROUP BY job_id
),
progress AS (
    SELECT *, (SELECT count(*) FROM new_jobs WHERE first_month = batch_month) AS inserted FROM months
)
SELECT *, postings - rejected - inserted AS updated,
       ((SELECT count(*) FROM fact_job) + sum(inserted) OVER (ORDER BY batch_month))::BIGINT
           AS jobs_after
FROM progress
