-- The median pay of each skill's jobs, and its median ratio to the role's.
WITH priced AS (
    SELECT job_id, (salary_min::DECIMAL(38,2) + salary_max) / 2 AS pay,
           pay / median(pay) OVER (PARTITION BY role_id) AS ratio
    FROM fact_job WHERE role_id IS NOT NULL AND salary_min > 0 AND salary_min <= salary_max
),
held AS (
    SELECT DISTINCT job_id, skill_id FROM job_skill
    WHERE job_id IS NOT NULL AND skill_id IS NOT NULL
)
SELECT skill_id, skill_name, count(*) AS job_count,
       median(pay) AS median_pay, median(ratio) AS median_ratio
FROM held JOIN priced USING (job_id) JOIN dim_skill USING (skill_id)
GROUP BY skill_id, skill_name
