-- Every posting with the warehouse's types and lengths.
SELECT * EXCLUDE (received_at) REPLACE (
           left(job_title, 255) AS job_title, left(company_name, 255) AS company_name,
           left(city, 255) AS city, left(country, 255) AS country,
           TRY_CAST(latitude::VARCHAR AS DECIMAL(9,6)) AS latitude,
           TRY_CAST(longitude::VARCHAR AS DECIMAL(9,6)) AS longitude,
           left(role_name, 255) AS role_name, left(portal_name, 255) AS portal_name,
           left(salary_range, 255) AS salary_range, left(experience, 100) AS experience,
           left(work_type, 100) AS work_type, left(preference, 255) AS preference,
           left(contact_person, 255) AS contact_person, left(contact_number, 50) AS contact_number),
       coalesce(NOT isnan(latitude) AND abs(latitude) >= 999.9999995, false)
           OR coalesce(NOT isnan(longitude) AND abs(longitude) >= 999.9999995, false) AS cast_failed
FROM raw_postings
