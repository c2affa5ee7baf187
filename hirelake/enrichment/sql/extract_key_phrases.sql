-- The ten longest runs of words between stop words and punctuation in every description.
WITH pieces AS (
    SELECT ingest_seq, job_id,
           regexp_extract_all(job_description, '[\p{L}\p{Nd}]+(-[\p{L}\p{Nd}]+)*|[^ ]') AS tokens
    FROM raw_postings
),
tokens AS (
    SELECT ingest_seq, job_id, place, lower(token) AS word,
           NOT regexp_matches(token, '^[\p{L}\p{Nd}]') OR lower(token) IN ('a', 'after', 'an', 'and',
               'are', 'around', 'as', 'at', 'for', 'has', 'in', 'is', 'of', 'on', 'or', 'our', 'the',
               'to', 'we', 'will', 'with', 'you', 'your') AS ends_run
    FROM (SELECT ingest_seq, job_id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token
          FROM pieces)
),
runs AS (
    SELECT ingest_seq, job_id, string_agg(word, ' ' ORDER BY place) AS phrase,
           count(*) AS words, min(place) AS place
    FROM (SELECT *, sum(ends_run::INTEGER) OVER (PARTITION BY ingest_seq ORDER BY place) AS run
          FROM tokens)
    WHERE NOT ends_run GROUP BY ingest_seq, job_id, run
)
SELECT ingest_seq,
       row_number() OVER (PARTITION BY ingest_seq ORDER BY words DESC, min(place))::INTEGER
           AS phrase_rank,
       job_id, phrase, 'job_description' AS source_field
FROM runs WHERE length(phrase) <= 255
GROUP BY ingest_seq, job_id, phrase, words
QUALIFY phrase_rank <= 10
