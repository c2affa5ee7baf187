-- The ten countries with the most jobs.
WITH countries AS (
    SELECT location_id,
           arg_min(country, location_id) OVER (PARTITION BY lower(rtrim(country, ' '))) AS country
    FROM dim_location
)
SELECT country, count(*) AS job_count,
       row_number() OVER (ORDER BY job_count DESC, country)::INTEGER AS country_rank
FROM fact_job JOIN countries USING (location_id)
GROUP BY country
QUALIFY country_rank <= 10
