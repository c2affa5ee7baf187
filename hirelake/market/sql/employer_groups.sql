-- Companies grouped by chains of shared contact numbers, found by transitive closure.
WITH RECURSIVE numbers AS (
    SELECT DISTINCT company_id, regexp_replace(contact_number, '[^0-9]', '', 'g') AS digits
    FROM fact_job JOIN dim_company USING (company_id) WHERE length(digits) >= 7
),
reached(company_id, origin) AS (
    SELECT company_id, company_id FROM dim_company
    UNION
    SELECT company_id, origin
    FROM (SELECT DISTINCT digits, origin FROM reached JOIN numbers USING (company_id))
    JOIN numbers USING (digits)
    WHERE origin < company_id
),
members AS (
    SELECT company_id, min(origin) AS group_id,
           (SELECT count(*) FROM fact_job f WHERE f.company_id = r.company_id) AS jobs
    FROM reached r GROUP BY company_id
)
SELECT company_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_companies,
       sum(jobs) OVER (PARTITION BY group_id)::BIGINT AS group_jobs
FROM members
