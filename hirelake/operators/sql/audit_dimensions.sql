-- One audit entry per company, location, role, portal and date that a posting touches.
WITH complete AS (
    SELECT * FROM raw_postings
    WHERE job_id IS NOT NULL AND company_name IS NOT NULL AND city IS NOT NULL
      AND country IS NOT NULL AND role_name IS NOT NULL AND portal_name IS NOT NULL
),
brought(ingest_seq, step, table_name, spelling) AS (
    SELECT ingest_seq, 0, 'dim_company', [left(company_name, 255)] FROM complete
    UNION ALL
    SELECT ingest_seq, 1, 'dim_location', [left(city, 255), left(country, 255)] FROM complete
    UNION ALL
    SELECT ingest_seq, 2, 'dim_role', [left(role_name, 255)] FROM complete
    UNION ALL
    SELECT ingest_seq, 3, 'dim_portal', [left(portal_name, 255)] FROM complete
    UNION ALL
    SELECT ingest_seq, 4, 'dim_date', [posting_date::VARCHAR] FROM complete
),
kept(table_name, id, spelling) AS (
    SELECT 'dim_company', company_id, [company_name] FROM dim_company
    UNION ALL
    SELECT 'dim_location', location_id, [city, country] FROM dim_location
    UNION ALL
    SELECT 'dim_role', role_id, [role_name] FROM dim_role
    UNION ALL
    SELECT 'dim_portal', portal_id, [portal_name] FROM dim_portal
    UNION ALL
    SELECT 'dim_date', date_id, [full_date::VARCHAR] FROM dim_date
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
)
SELECT row_number() OVER (ORDER BY ingest_seq, step) AS log_id, table_name,
       CASE WHEN creates THEN 'INSERT' ELSE 'UPDATE' END AS operation,
       id AS record_id, 'loader' AS changed_by, received_at AS changed_at,
       upper(table_name[5]) || table_name[6:]
           || CASE WHEN creates THEN ' Added: ' ELSE ' Updated: ' END
           || concat_ws(', ', spelling[1], spelling[2]) AS details
FROM touches JOIN raw_postings USING (ingest_seq)
