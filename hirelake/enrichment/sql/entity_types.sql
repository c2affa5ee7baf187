-- The distinct entity types in sound payloads.
WITH replies AS (SELECT DISTINCT * FROM text_analyses),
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
)
SELECT DISTINCT unnest(elements) ->> 'type' AS entity_type FROM sound_entities
