-- The rows of each table after a first load.
WITH lists AS (
    SELECT *,
           list_filter([trim(piece, ' ') FOR piece IN string_split(skills_string, ',')],
                       lambda piece: piece <> '') AS skills,
           coalesce(list_max([length(skill) FOR skill IN skills]) > 255, false) AS long_skill
    FROM raw_postings
),
checked AS (
    SELECT lists.*,
           lists.job_id IS NULL OR company_name IS NULL OR city IS NULL OR country IS NULL
           OR role_name IS NULL OR portal_name IS NULL OR long_skill
           OR coalesce(NOT isnan(latitude) AND abs(latitude) >= 999.9999995, false)
           OR coalesce(NOT isnan(longitude) AND abs(longitude) >= 999.9999995, false) AS refused
    FROM lists
),
accepted AS (SELECT * FROM checked WHERE NOT refused),
counts(table_name, row_count) AS (
    SELECT 'dim_company', count(DISTINCT lower(rtrim(left(company_name, 255), ' '))) FROM accepted
    UNION ALL
    SELECT 'dim_location',
           count(DISTINCT [lower(rtrim(left(city, 255), ' ')), lower(rtrim(left(country, 255), ' '))])
    FROM accepted
    UNION ALL
    SELECT 'dim_role', count(DISTINCT lower(rtrim(left(role_name, 255), ' '))) FROM accepted
    UNION ALL
    SELECT 'dim_portal', count(DISTINCT lower(rtrim(left(portal_name, 255), ' '))) FROM accepted
    UNION ALL
    SELECT 'dim_date', count(DISTINCT posting_date) FROM accepted
    UNION ALL
    SELECT 'dim_skill', count(DISTINCT lower(skill))
    FROM (SELECT unnest(skills) AS skill FROM accepted)
    UNION ALL
    SELECT 'fact_job', count(DISTINCT job_id) FROM accepted
    UNION ALL
    SELECT 'job_skill', sum(links)
    FROM (SELECT arg_max(len(skills), ingest_seq) FILTER (trim(skills_string, ' ') <> '') AS links
          FROM accepted GROUP BY job_id)
    UNION ALL
    SELECT unnest(['job_key_phrase', 'job_entity']), 0
    UNION ALL
    SELECT 'audit_log', 5 * count(*) + count(posting_date) + coalesce(sum(len(skills)), 0)
    FROM accepted
    UNION ALL
    SELECT 'rejected', count(*) FROM checked WHERE refused
)
SELECT table_name, coalesce(row_count, 0)::BIGINT AS row_count FROM counts
