-- The role and portal dimensions after the postings are merged into them.
WITH brought(ingest_seq, step, table_name, spelling) AS (
    SELECT ingest_seq, 2, 'dim_role', [left(role_name, 255)] FROM raw_postings
    UNION ALL
    SELECT ingest_seq, 3, 'dim_portal', [left(portal_name, 255)] FROM raw_postings
),
kept(table_name, id, spelling) AS (
    SELECT 'dim_role', role_id, [role_name] FROM dim_role
    UNION ALL
    SELECT 'dim_portal', portal_id, [portal_name] FROM dim_portal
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
incoming AS (SELECT table_name, id, spelling, count(*) AS postings FROM touches GROUP BY ALL)
SELECT table_name, id AS record_id, coalesce(k.spelling, i.spelling)[1] AS record_name,
       coalesce(postings, 0) AS postings,
       CASE WHEN k.id IS NULL THEN 'inserted'
            WHEN i.id IS NULL THEN 'untouched' ELSE 'updated' END AS outcome
FROM kept k FULL JOIN incoming i USING (table_name, id)
