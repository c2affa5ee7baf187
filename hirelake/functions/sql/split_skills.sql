-- One row per listed skill.
WITH lists AS (
    SELECT *,
           list_filter([trim(piece, ' ') FOR piece IN string_split(skills_string, ',')],
                       lambda piece: piece <> '') AS skills,
           coalesce(list_max([length(skill) FOR skill IN skills]) > 255, false) AS long_skill
    FROM raw_postings
)
SELECT ingest_seq, generate_subscripts(skills, 1)::INTEGER AS skill_position, job_id,
       unnest(skills) AS skill_name
FROM lists
