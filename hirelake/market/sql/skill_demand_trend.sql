-- Each skill's jobs, share and change, month by month.
WITH dated AS (
    SELECT job_id, date_trunc('month', full_date)::DATE AS month_start
    FROM fact_job JOIN dim_date USING (date_id) WHERE full_date IS NOT NULL
),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM dated
),
totals AS (SELECT month_start, count(*) AS all_jobs FROM dated GROUP BY ALL),
demand AS (
    SELECT skill_id, month_start, count(DISTINCT job_id) AS jobs
    FROM job_skill JOIN dated USING (job_id) GROUP BY ALL
),
grid AS (SELECT * FROM dim_skill, months WHERE skill_id IN (SELECT skill_id FROM demand))
SELECT skill_id, month_start, skill_name, coalesce(jobs, 0) AS job_count,
       job_count / all_jobs AS job_share,
       job_count - lag(job_count) OVER (PARTITION BY skill_id ORDER BY month_start) AS count_change
FROM grid LEFT JOIN demand USING (skill_id, month_start) LEFT JOIN totals USING (month_start)
