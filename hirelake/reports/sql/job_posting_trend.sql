-- The jobs of each posting day.
SELECT date_id, full_date, year_number, month_name, day_of_week,
       month(full_date)::INTEGER AS month_number, count(*) AS job_count
FROM fact_job JOIN dim_date USING (date_id)
GROUP BY date_id, full_date, year_number, month_name, day_of_week
