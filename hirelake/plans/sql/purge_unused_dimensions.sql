-- One audit entry per dimension row that nothing points to.
WITH unused(table_name, record_id, details) AS (
    SELECT 'dim_company', company_id, 'Company Deleted: ' || company_name
    FROM dim_company ANTI JOIN fact_job USING (company_id)
    UNION ALL
    SELECT 'dim_location', location_id, 'Location Deleted: ' || city || ', ' || country
    FROM dim_location ANTI JOIN fact_job USING (location_id)
    UNION ALL
    SELECT 'dim_role', role_id, 'Role Deleted: ' || role_name
    FROM dim_role ANTI JOIN fact_job USING (role_id)
    UNION ALL
    SELECT 'dim_portal', portal_id, 'Portal Deleted: ' || portal_name
    FROM dim_portal ANTI JOIN fact_job USING (portal_id)
    UNION ALL
    SELECT 'dim_date', date_id, 'Date Deleted: ' || strftime(full_date, '%Y-%m-%d')
    FROM dim_date ANTI JOIN fact_job USING (date_id)
    UNION ALL
    SELECT 'dim_skill', skill_id, 'Skill Deleted: ' || skill_name
    FROM dim_skill ANTI JOIN job_skill USING (skill_id)
)
SELECT table_name, record_id, 'DELETE' AS operation, details FROM unused
