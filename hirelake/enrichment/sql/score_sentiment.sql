-- The tone of every description, from two word lists.
WITH counted AS (
    SELECT ingest_seq, job_id,
           [lower(word) FOR word IN
            regexp_extract_all(nullif(trim(job_description, ' '), ''), '\p{L}+')] AS words,
           len(list_filter(words, lambda word: word IN ('great', 'supportive', 'generous',
               'friendly', 'rewarding', 'flexible', 'inspiring', 'calm'))) AS p,
           len(list_filter(words, lambda word: word IN ('poor', 'stressful', 'exhausting',
               'unpaid', 'chaotic', 'harsh', 'tedious', 'cramped'))) AS n
    FROM raw_postings
)
SELECT ingest_seq, job_id, greatest(p, n, 0.5::DOUBLE) / (p + n + 0.5::DOUBLE) AS sentiment_score,
       CASE WHEN p > n THEN 'Positive' WHEN n > p THEN 'Negative' WHEN p = n THEN 'Neutral' END
           AS sentiment_label
FROM counted
