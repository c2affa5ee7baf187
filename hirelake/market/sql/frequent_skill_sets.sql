-- The frequent sets of two to five skills.
WITH held AS (
    SELECT DISTINCT job_id, skill_id FROM job_skill
    WHERE job_id IS NOT NULL AND skill_id IS NOT NULL
),
totals AS (SELECT count(DISTINCT job_id) AS n, greatest(3, n / 2000) AS enough FROM held),
sets_1 AS (SELECT job_id, [skill_id] AS grown FROM held),
sets_2 AS (
    SELECT job_id, list_append(members, skill_id) AS grown
    FROM (SELECT job_id, grown AS members FROM sets_1) JOIN held USING (job_id)
    WHERE skill_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT enough FROM totals)
),
sets_3 AS (
    SELECT job_id, list_append(members, skill_id) AS grown
    FROM (SELECT job_id, grown AS members FROM sets_2) JOIN held USING (job_id)
    WHERE skill_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT enough FROM totals)
),
sets_4 AS (
    SELECT job_id, list_append(members, skill_id) AS grown
    FROM (SELECT job_id, grown AS members FROM sets_3) JOIN held USING (job_id)
    WHERE skill_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT enough FROM totals)
),
sets_5 AS (
    SELECT job_id, list_append(members, skill_id) AS grown
    FROM (SELECT job_id, grown AS members FROM sets_4) JOIN held USING (job_id)
    WHERE skill_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT enough FROM totals)
)
SELECT array_to_string(grown, ',') AS skill_ids, len(grown)::INTEGER AS set_size,
       count(*) AS job_count, count(*) / (SELECT n FROM totals) AS job_share
FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4 UNION ALL FROM sets_5)
GROUP BY grown
