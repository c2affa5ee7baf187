-- One audit entry per listed skill.
WITH lists AS (
    SELECT *,
           list_filter([trim(piece, ' ') FOR piece IN string_split(skills_string, ',')],
                       lambda piece: piece <> '') AS skills,
           coalesce(list_max([length(skill) FOR skill IN skills]) > 255, false) AS long_skill
    FROM raw_postings
),
brought(ingest_seq, step, table_name, spelling) AS (
    SELECT ingest_seq, generate_subscripts(skills, 1), 'dim_skill', [unnest(skills)]
    FROM lists WHERE NOT long_skill
),
kept(table_name, id, spelling) AS (
    SELECT 'dim_skill', skill_id, [skill_name] FROM dim_skill
),
mentions AS (
    SELECT *, [lower(rtrim(name, ' ')) FOR name IN spelling] AS match_key
    FROM brought WHERE list_count(spelling) = len(spelling)
),
known AS (
    SELECT table_name, [lower(rtrim(name, ' ')) FOR name IN spelling] AS match_key,
           min(id) AS id, arg_min(spelling, id) AS spelling
    FROM kept GROUP BY ALL
),
first_mentions AS (
    SELECT * FROM mentions ANTI JOIN known USING (table_name, match_key)
    QUALIFY row_number() OVER (PARTITION BY table_name, match_key ORDER BY ingest_seq, step) = 1
),
created AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM kept WHERE kept.table_name = m.table_name)
              + row_number() OVER (PARTITION BY table_name ORDER BY ingest_seq, step) AS id
    FROM first_mentions m
),
touches AS (
    SELECT m.ingest_seq, m.step, table_name, coalesce(k.id, c.id) AS id,
           coalesce(k.spelling, c.spelling) AS spelling,
           coalesce(c.ingest_seq = m.ingest_seq AND c.step = m.step, false) AS creates
    FROM mentions m
    LEFT JOIN known k USING (table_name, match_key)
    LEFT JOIN created c USING (table_name, match_key)
)
SELECT row_number() OVER (ORDER BY ingest_seq, step) AS log_id, table_name,
       CASE WHEN creates THEN 'INSERT' ELSE 'UPDATE' END AS operation,
       id AS record_id, 'loader' AS changed_by, received_at AS changed_at,
       upper(table_name[5]) || table_name[6:]
           || CASE WHEN creates THEN ' Added: ' ELSE ' Updated: ' END
           || concat_ws(', ', spelling[1], spelling[2]) AS details
FROM touches JOIN raw_postings USING (ingest_seq)
