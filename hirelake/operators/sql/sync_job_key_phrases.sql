-- The key phrases after a sync, without the ids of new ones, which may be any.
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
latest AS (
    SELECT * FROM sound_phrases WHERE job_id IS NOT NULL
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY job_id)
),
phrase_rows AS (
    SELECT ingest_seq, element_position, job_id, e ->> 'phrase' AS phrase,
           coalesce(e ->> 'source', 'Description') AS source_field
    FROM (SELECT *, generate_subscripts(elements, 1)::INTEGER AS element_position,
                 unnest(elements) AS e
          FROM latest)
),
listed AS (
    SELECT *, [lower(rtrim(phrase, ' '))] AS match_key,
           row_number() OVER (PARTITION BY job_id, match_key ORDER BY element_position) AS turn
    FROM phrase_rows
),
kept AS (
    SELECT *, [lower(rtrim(phrase, ' '))] AS match_key,
           row_number() OVER (PARTITION BY job_id, match_key ORDER BY phrase_id) AS turn
    FROM job_key_phrase
)
SELECT job_id, coalesce(k.phrase, l.phrase) AS phrase,
       l.source_field, phrase_id AS stored_id
FROM listed l LEFT JOIN kept k USING (job_id, match_key, turn)
UNION ALL
SELECT job_id, phrase, source_field, phrase_id
FROM job_key_phrase ANTI JOIN latest USING (job_id)
