-- One row per element of the sound key phrase payloads.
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
phrase_rows AS (
    SELECT ingest_seq, element_position, job_id, e ->> 'phrase' AS phrase,
           coalesce(e ->> 'source', 'Description') AS source_field
    FROM (SELECT *, generate_subscripts(elements, 1)::INTEGER AS element_position,
                 unnest(elements) AS e
          FROM sound_phrases)
)
SELECT * FROM phrase_rows
