-- The entities after a sync, without the ids of new ones, which may be any.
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
),
latest AS (
    SELECT * FROM sound_entities WHERE job_id IS NOT NULL
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY job_id)
),
entity_rows AS (
    SELECT ingest_seq, element_position, job_id, e ->> 'entity' AS entity_name,
           e ->> 'type' AS entity_type, CAST(e ->> 'confidence' AS DECIMAL(5,4)) AS confidence
    FROM (SELECT *, generate_subscripts(elements, 1)::INTEGER AS element_position,
                 unnest(elements) AS e
          FROM latest)
),
listed AS (
    SELECT *, [lower(rtrim(entity_name, ' ')), lower(rtrim(entity_type, ' '))] AS match_key,
           row_number() OVER (PARTITION BY job_id, match_key ORDER BY element_position) AS turn
    FROM entity_rows
),
kept AS (
    SELECT *, [lower(rtrim(entity_name, ' ')), lower(rtrim(entity_type, ' '))] AS match_key,
           row_number() OVER (PARTITION BY job_id, match_key ORDER BY entity_id) AS turn
    FROM job_entity
)
SELECT job_id, coalesce(k.entity_name, l.entity_name) AS entity_name,
       coalesce(k.entity_type, l.entity_type) AS entity_type,
       l.confidence, entity_id AS stored_id
FROM listed l LEFT JOIN kept k USING (job_id, match_key, turn)
UNION ALL
SELECT job_id, entity_name, entity_type, confidence, entity_id
FROM job_entity ANTI JOIN latest USING (job_id)
