-- The ten companies with the most jobs.
SELECT company_id, company_name,
       count(*) AS job_count,
       row_number() OVER (ORDER BY job_count DESC, company_name, company_id)::INTEGER AS hiring_rank
FROM fact_job JOIN dim_company USING (company_id)
GROUP BY company_id, company_name
QUALIFY hiring_rank <= 10
