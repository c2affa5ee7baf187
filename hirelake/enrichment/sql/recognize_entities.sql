-- The known names, addresses and durations that every description mentions.
WITH listed(entity_type, name) AS (
    SELECT 'Organization', company_name FROM dim_company
    UNION ALL SELECT 'Location', city FROM dim_location
    UNION ALL SELECT 'Skill', skill_name FROM dim_skill
),
known AS (
    SELECT DISTINCT entity_type,
           [lower(word) FOR word IN regexp_extract_all(name, '[\p{L}\p{Nd}]+')] AS wanted
    FROM listed
),
known_words AS (
    SELECT entity_type, array_to_string(wanted, ' ') AS entity_name, len(wanted) AS size,
           generate_subscripts(wanted, 1) AS shift, unnest(wanted) AS word
    FROM known
),
texts AS (
    SELECT ingest_seq, job_id, lower(job_description) AS lowered,
           [lower(word) FOR word IN regexp_extract_all(job_description, '[\p{L}\p{Nd}]+')] AS words
    FROM raw_postings
),
text_words AS (
    SELECT ingest_seq, job_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts
),
patterns(entity_type, pattern, confidence) AS (
    VALUES ('Email', '[a-z0-9._+-]+@[a-z0-9-]+(\.[a-z0-9-]+)+', 0.99),
           ('URL', 'https?://[a-z0-9./_-]*[a-z0-9]', 0.99),
           ('Quantity', '[0-9]+[ ]years', 0.9)
),
found AS (
    SELECT ingest_seq, entity_type, entity_name, job_id, 0.8 AS confidence
    FROM text_words JOIN known_words USING (word)
    GROUP BY ingest_seq, entity_type, entity_name, job_id, size, place - shift
    HAVING count(*) = size
    UNION ALL
    SELECT ingest_seq, entity_type, unnest(regexp_extract_all(lowered, pattern)), job_id, confidence
    FROM texts, patterns
)
SELECT ingest_seq, entity_type, entity_name, job_id, count(*) AS mentions,
       confidence::DOUBLE AS confidence
FROM found GROUP BY ALL
