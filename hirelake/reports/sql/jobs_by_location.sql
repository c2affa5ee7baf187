-- The jobs at each location.
SELECT location_id, city, country, latitude, longitude,
       count(*) AS job_count
FROM fact_job JOIN dim_location USING (location_id)
GROUP BY location_id, city, country, latitude, longitude
