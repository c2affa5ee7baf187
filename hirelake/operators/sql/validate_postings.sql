-- Every reason why a posting cannot be loaded.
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
faults AS (
    SELECT ingest_seq, lists.job_id, list_filter([
               CASE WHEN lists.job_id IS NULL THEN 'missing_job_id' END,
               CASE WHEN company_name IS NULL THEN 'missing_company_name' END,
               CASE WHEN city IS NULL THEN 'missing_city' END,
               CASE WHEN country IS NULL THEN 'missing_country' END,
               CASE WHEN role_name IS NULL THEN 'missing_role_name' END,
               CASE WHEN portal_name IS NULL THEN 'missing_portal_name' END,
               CASE WHEN NOT isnan(latitude) AND abs(latitude) >= 999.9999995
                      OR NOT isnan(longitude) AND abs(longitude) >= 999.9999995
                    THEN 'bad_coordinate' END,
               CASE WHEN long_skill THEN 'long_skill' END,
               CASE WHEN key_phrases_json IS NOT NULL AND p.elements IS NULL
                    THEN 'bad_key_phrases' END,
               CASE WHEN entities_json IS NOT NULL AND e.elements IS NULL THEN 'bad_entities' END
           ], lambda reason: reason IS NOT NULL) AS reasons
    FROM lists
    LEFT JOIN replies USING (ingest_seq)
    LEFT JOIN sound_phrases p USING (ingest_seq)
    LEFT JOIN sound_entities e USING (ingest_seq)
)
SELECT ingest_seq, job_id, len(reasons) = 0 AS accepted, reasons FROM faults
