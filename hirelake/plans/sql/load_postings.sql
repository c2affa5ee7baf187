-- What every job has after the whole load.
WITH lists AS (
    SELECT *,
           list_filter([trim(piece, ' ') FOR piece IN string_split(skills_string, ',')],
                       lambda piece: piece <> '') AS skills,
           coalesce(list_max([length(skill) FOR skill IN skills]) > 255, false) AS long_skill
    FROM raw_postings
),
replies AS (SELECT DISTINCT * FROM text_analyses),
phrase_arrays AS (
    SELECT ingest_seq, job_id,
           CASE WHEN json_valid(key_phrases_json) THEN
               CASE WHEN json_type(key_phrases_json) = 'ARRAY' THEN key_phrases_json -> '$[*]' END
           END AS elements
    FROM replies
),
sound_phrases AS (
    SELECT * FROM phrase_arrays
    WHERE len(elements) = len(list_filter(elements, lambda e:
        json_type(e, '$.phrase') = 'VARCHAR' AND length(e ->> 'phrase') <= 255
        AND ((e ->> 'source') IS NULL
             OR json_type(e, '$.source') = 'VARCHAR' AND length(e ->> 'source') <= 255)))
),
entity_arrays AS (
    SELECT ingest_seq, job_id,
           CASE WHEN json_valid(entities_json) THEN
               CASE WHEN json_type(entities_json) = 'ARRAY' THEN entities_json -> '$[*]' END
           END AS elements
    FROM replies
),
sound_entities AS (
    SELECT * FROM entity_arrays
    WHERE len(elements) = len(list_filter(elements, lambda e:
        json_type(e, '$.entity') = 'VARCHAR' AND length(e ->> 'entity') <= 255
        AND json_type(e, '$.type') = 'VARCHAR' AND length(e ->> 'type') <= 100
        AND ((e ->> 'confidence') IS NULL
             OR json_type(e, '$.confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                AND TRY_CAST(e ->> 'confidence' AS DECIMAL(5,4)) IS NOT NULL)))
),
checked AS (
    SELECT lists.*,
           TRY_CAST(greatest(confidence_scores.positive, confidence_scores.neutral,
                             confidence_scores.negative)::VARCHAR AS DECIMAL(5,4)) AS score,
           len(p.elements) AS phrases, len(e.elements) AS mentions,
           lists.job_id IS NULL OR company_name IS NULL OR city IS NULL OR country IS NULL
           OR role_name IS NULL OR portal_name IS NULL OR long_skill
           OR coalesce(NOT isnan(latitude) AND abs(latitude) >= 999.9999995, false)
           OR coalesce(NOT isnan(longitude) AND abs(longitude) >= 999.9999995, false)
           OR key_phrases_json IS NOT NULL AND p.elements IS NULL
           OR entities_json IS NOT NULL AND e.elements IS NULL AS refused
    FROM lists
    LEFT JOIN replies USING (ingest_seq)
    LEFT JOIN sound_phrases p USING (ingest_seq)
    LEFT JOIN sound_entities e USING (ingest_seq)
),
accepted AS (SELECT * FROM checked WHERE NOT refused),
brought(ingest_seq, step, table_name, spelling) AS (
    SELECT ingest_seq, 0, 'dim_company', [left(company_name, 255)] FROM accepted
),
kept(table_name, id, spelling) AS (
    SELECT 'dim_company', company_id, [company_name] FROM dim_company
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
),
incoming AS (
    SELECT job_id, count(*) AS postings, arg_max(id, ingest_seq) AS company,
           arg_max(score, ingest_seq) AS score,
           arg_max(len(skills), ingest_seq) FILTER (trim(skills_string, ' ') <> '') AS links,
           arg_max(phrases, ingest_seq) AS phrases, arg_max(mentions, ingest_seq) AS mentions
    FROM accepted JOIN touches USING (ingest_seq) GROUP BY job_id
),
jobs AS (SELECT * FROM fact_job FULL JOIN incoming USING (job_id))
SELECT job_id, coalesce(postings, 0) AS postings, coalesce(company, company_id) AS company_id,
       coalesce(score, sentiment_score) AS sentiment_score,
       coalesce(links, (SELECT count(*) FROM job_skill c WHERE c.job_id = f.job_id)) AS skill_links,
       coalesce(phrases, (SELECT count(*) FROM job_key_phrase c WHERE c.job_id = f.job_id))
           AS key_phrases,
       coalesce(mentions, (SELECT count(*) FROM job_entity c WHERE c.job_id = f.job_id)) AS entities
FROM jobs f
