-- The phrases and entities in sound payloads, and the jobs that have any.
WITH replies AS (SELECT DISTINCT * FROM text_analyses),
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
phrase_rows AS (
    SELECT ingest_seq, element_position, job_id, e ->> 'phrase' AS phrase,
           coalesce(e ->> 'source', 'Description') AS source_field
    FROM (SELECT *, generate_subscripts(elements, 1)::INTEGER AS element_position,
                 unnest(elements) AS e
          FROM sound_phrases)
),
entity_rows AS (
    SELECT ingest_seq, element_position, job_id, e ->> 'entity' AS entity_name,
           e ->> 'type' AS entity_type, CAST(e ->> 'confidence' AS DECIMAL(5,4)) AS confidence
    FROM (SELECT *, generate_subscripts(elements, 1)::INTEGER AS element_position,
                 unnest(elements) AS e
          FROM sound_entities)
)
SELECT 'key_phrases' AS measure, '' AS entity_type, count(*) AS elements,
       count(DISTINCT job_id) AS job_count
FROM phrase_rows
UNION ALL
SELECT 'entities', '', count(*), count(DISTINCT job_id) FROM entity_rows
UNION ALL
SELECT 'entity_type', entity_type, count(*), count(DISTINCT job_id)
FROM entity_rows GROUP BY entity_type
