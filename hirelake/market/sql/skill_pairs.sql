-- The pairs of skills that at least three jobs share, with their lift.
WITH held AS (
    SELECT DISTINCT job_id, skill_id FROM job_skill
    WHERE job_id IS NOT NULL AND skill_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY skill_id) AS jobs FROM held)
SELECT a.skill_id AS skill_a, b.skill_id AS skill_b, count(*) AS job_count,
       a.jobs AS jobs_a, b.jobs AS jobs_b,
       count(*) * (SELECT count(DISTINCT job_id) FROM held) / (a.jobs * b.jobs) AS lift
FROM counted a JOIN counted b ON a.job_id = b.job_id AND a.skill_id < b.skill_id
GROUP BY a.skill_id, b.skill_id, a.jobs, b.jobs
HAVING count(*) >= 3
