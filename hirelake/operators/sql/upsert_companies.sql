-- The company dimension after the postings are merged into it.
WITH brought(ingest_seq, step, table_name, spelling) AS (
    SELECT ingest_seq, 0, 'dim_company', [left(company_name, 255)] FROM raw_postings
),
kept(table_name, id, spelling) AS (
    SELECT 'dim_company', company_id, [company_name] FROM dim_company
),
mentions AS (
    SELECT *, [lower(rtrim(name, ' ')) FOR name IN spelling] AS match_key
    FROM brought WHERE list_count(spelling) = len(spelling)
),
known AS (
    SELECT table_name, [lower(rtrim(name, ' ')) FOR name IN spelling] AS match_key,
           min(id) AS id, arg_min(spelling, id) AS spelling
    FROM kept GROUP BY ALL
),
first_mentions AS (
    SELECT * FROM mentions ANTI JOIN known USING (table_name, match_key)
    QUALIFY row_number() OVER (PARTITION BY table_name, match_key ORDER BY ingest_seq, step) = 1
),
created AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM kept WHERE kept.table_name = m.table_name)
              + row_number() OVER (PARTITION BY table_name ORDER BY ingest_seq, step) AS id
    FROM first_mentions m
),
touches AS (
    SELECT m.ingest_seq, m.step, table_name, coalesce(k.id, c.id) AS id,
           coalesce(k.spelling, c.spelling) AS spelling,
           coalesce(c.ingest_seq = m.ingest_seq AND c.step = m.step, false) AS creates
    FROM mentions m
    LEFT JOIN known k USING (table_name, match_key)
    LEFT JOIN created c USING (table_name, match_key)
),
incoming AS (
    SELECT id, spelling, arg_max(company_size, ingest_seq) AS size,
           arg_max(company_profile, ingest_seq) AS profile
    FROM touches JOIN raw_postings USING (ingest_seq) GROUP BY ALL
)
SELECT coalesce(company_id, id) AS company_id, coalesce(company_name, spelling[1]) AS company_name,
       coalesce(size, company_size) AS company_size,
       coalesce(profile, company_profile) AS company_profile,
       CASE WHEN d.company_id IS NULL THEN 'inserted'
            WHEN id IS NULL THEN 'untouched' ELSE 'updated' END AS outcome
FROM dim_company d FULL JOIN incoming ON d.company_id = id
