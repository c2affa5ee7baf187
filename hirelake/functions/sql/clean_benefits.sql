-- Every posting's benefits without braces and apostrophes.
SELECT ingest_seq, job_id, regexp_replace(benefits, '[{}'']', '', 'g') AS benefits
FROM raw_postings
