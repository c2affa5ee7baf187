-- The ten descriptions with the highest BM25 score for each saved question.
WITH questions(question_id, question) AS (
    VALUES (1, 'Which senior data engineer jobs are in Port Quillam?'),
           (2, 'Who needs a nurse for urgent triage plans?'),
           (3, 'Where is ledger auditing done in a calm team?')
),
asked AS (
    SELECT DISTINCT question_id,
           unnest([lower(word) FOR word IN regexp_extract_all(question, '[\p{L}\p{Nd}]+')]) AS word
    FROM questions
),
texts AS (
    SELECT job_id,
           [lower(word) FOR word IN regexp_extract_all(job_description, '[\p{L}\p{Nd}]+')] AS words
    FROM fact_job WHERE len(words) > 0
),
corpus AS (SELECT count(*) AS n, avg(len(words)) AS mean_size FROM texts),
frequencies AS (
    SELECT job_id, size, word, count(*)::DOUBLE AS f, count(*) OVER (PARTITION BY word)::DOUBLE AS d
    FROM (SELECT job_id, len(words) AS size, unnest(words) AS word FROM texts)
    GROUP BY job_id, size, word
),
scored AS (
    SELECT question_id, job_id,
           sum(ln(1 + (n - d + 0.5) / (d + 0.5))
               * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean_size))) AS relevance
    FROM asked JOIN frequencies USING (word), corpus GROUP BY ALL
)
SELECT question_id,
       row_number() OVER (PARTITION BY question_id ORDER BY round(relevance, 6) DESC, job_id)::INTEGER
           AS hit_rank,
       job_id, relevance
FROM scored QUALIFY hit_rank <= 10
