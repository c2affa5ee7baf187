-- The mean score and the jobs per label of each company.
WITH jobs AS (SELECT *, sentiment_score AS score FROM fact_job)
SELECT company_id, company_name,
       CAST((2 * sum((score * 10000)::HUGEINT) * 100 + sign(sum(score)) * count(score))
            // (2 * count(score)) AS DECIMAL(32,0)) * 0.000001 AS avg_sentiment_score,
       count(*) FILTER (lower(rtrim(sentiment_label, ' ')) = 'positive') AS positive_count,
       count(*) FILTER (lower(rtrim(sentiment_label, ' ')) = 'neutral') AS neutral_count,
       count(*) FILTER (lower(rtrim(sentiment_label, ' ')) = 'negative') AS negative_count,
       count(*) AS job_count
FROM jobs JOIN dim_company USING (company_id)
GROUP BY company_id, company_name
