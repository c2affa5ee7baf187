-- The rows that violate each key of the warehouse.
WITH checks(table_name, constraint_type, column_name, violations) AS (
    SELECT 'dim_company', 'primary_key', 'company_id',
           count(*) - count(DISTINCT company_id) FROM dim_company
    UNION ALL
    SELECT 'dim_location', 'primary_key', 'location_id',
           count(*) - count(DISTINCT location_id) FROM dim_location
    UNION ALL
    SELECT 'dim_role', 'primary_key', 'role_id',
           count(*) - count(DISTINCT role_id) FROM dim_role
    UNION ALL
    SELECT 'dim_portal', 'primary_key', 'portal_id',
           count(*) - count(DISTINCT portal_id) FROM dim_portal
    UNION ALL
    SELECT 'dim_date', 'primary_key', 'date_id',
           count(*) - count(DISTINCT date_id) FROM dim_date
    UNION ALL
    SELECT 'dim_skill', 'primary_key', 'skill_id',
           count(*) - count(DISTINCT skill_id) FROM dim_skill
    UNION ALL
    SELECT 'fact_job', 'primary_key', 'job_id',
           count(*) - count(DISTINCT job_id) FROM fact_job
    UNION ALL
    SELECT 'job_skill', 'primary_key', 'job_skill_id',
           count(*) - count(DISTINCT job_skill_id) FROM job_skill
    UNION ALL
    SELECT 'job_key_phrase', 'primary_key', 'phrase_id',
           count(*) - count(DISTINCT phrase_id) FROM job_key_phrase
    UNION ALL
    SELECT 'job_entity', 'primary_key', 'entity_id',
           count(*) - count(DISTINCT entity_id) FROM job_entity
    UNION ALL
    SELECT 'dim_company', 'unique_key', 'company_name',
           count(*) - count(DISTINCT [lower(rtrim(company_name, ' '))])
    FROM dim_company
    UNION ALL
    SELECT 'dim_location', 'unique_key', 'city,country',
           count(*) - count(DISTINCT [lower(rtrim(city, ' ')), lower(rtrim(country, ' '))])
    FROM dim_location
    UNION ALL
    SELECT 'dim_role', 'unique_key', 'role_name',
           count(*) - count(DISTINCT [lower(rtrim(role_name, ' '))])
    FROM dim_role
    UNION ALL
    SELECT 'dim_portal', 'unique_key', 'portal_name',
           count(*) - count(DISTINCT [lower(rtrim(portal_name, ' '))])
    FROM dim_portal
    UNION ALL
    SELECT 'dim_date', 'unique_key', 'full_date',
           count(*) - count(DISTINCT [full_date])
    FROM dim_date
    UNION ALL
    SELECT 'dim_skill', 'unique_key', 'skill_name',
           count(*) - count(DISTINCT [lower(rtrim(skill_name, ' '))])
    FROM dim_skill
    UNION ALL
    SELECT 'fact_job', 'foreign_key', 'company_id', count(company_id)
    FROM fact_job ANTI JOIN dim_company USING (company_id)
    UNION ALL
    SELECT 'fact_job', 'foreign_key', 'location_id', count(location_id)
    FROM fact_job ANTI JOIN dim_location USING (location_id)
    UNION ALL
    SELECT 'fact_job', 'foreign_key', 'role_id', count(role_id)
    FROM fact_job ANTI JOIN dim_role USING (role_id)
    UNION ALL
    SELECT 'fact_job', 'foreign_key', 'portal_id', count(portal_id)
    FROM fact_job ANTI JOIN dim_portal USING (portal_id)
    UNION ALL
    SELECT 'fact_job', 'foreign_key', 'date_id', count(date_id)
    FROM fact_job ANTI JOIN dim_date USING (date_id)
    UNION ALL
    SELECT 'job_skill', 'foreign_key', 'skill_id', count(skill_id)
    FROM job_skill ANTI JOIN dim_skill USING (skill_id)
    UNION ALL
    SELECT 'job_skill', 'foreign_key', 'job_id', count(job_id)
    FROM job_skill ANTI JOIN fact_job USING (job_id)
    UNION ALL
    SELECT 'job_key_phrase', 'foreign_key', 'job_id', count(job_id)
    FROM job_key_phrase ANTI JOIN fact_job USING (job_id)
    UNION ALL
    SELECT 'job_entity', 'foreign_key', 'job_id', count(job_id)
    FROM job_entity ANTI JOIN fact_job USING (job_id)
)
SELECT * FROM checks
