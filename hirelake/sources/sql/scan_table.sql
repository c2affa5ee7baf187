-- The whole fact table.
SELECT * FROM fact_job
