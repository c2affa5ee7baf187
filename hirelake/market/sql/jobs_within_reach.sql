-- The market within 100 km of every location, by the haversine distance of every pair.
WITH placed AS (
    SELECT *, radians(latitude) AS north, radians(longitude) AS east FROM dim_location
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT a.location_id, a.city, a.country, count(DISTINCT b.location_id) AS location_count,
       count(job_id) AS job_count, count(DISTINCT company_id) AS company_count
FROM placed a
JOIN placed b ON 2 * 6371 * asin(least(1, sqrt(pow(sin((a.north - b.north) / 2), 2)
    + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2)))) <= 100
LEFT JOIN fact_job f ON f.location_id = b.location_id
GROUP BY ALL
