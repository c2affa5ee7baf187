-- The outcome of every description when words are counted in calls of five.
WITH calls AS (
    SELECT ingest_seq, (row_number() OVER (ORDER BY ingest_seq) + 4) // 5 AS call_number,
           coalesce(job_description, '') AS body
    FROM raw_postings
),
sized AS (SELECT *, max(length(body)) OVER (PARTITION BY call_number) AS longest FROM calls)
SELECT ingest_seq, call_number,
       CASE WHEN longest = 0 THEN 'skipped' WHEN longest > 5120 THEN 'call_failed'
            WHEN trim(body, ' ') = '' THEN 'document_error' ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN len(regexp_extract_all(body, '\p{L}+'))::INTEGER END
           AS word_count
FROM sized
