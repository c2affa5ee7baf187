-- The stored score and label of each reply, beside the service's own label.
WITH replies AS (SELECT DISTINCT * FROM text_analyses),
scored AS (
    SELECT ingest_seq, job_id,
           TRY_CAST(greatest(confidence_scores.positive, confidence_scores.neutral,
                             confidence_scores.negative)::VARCHAR AS DECIMAL(5,4)) AS sentiment_score,
           CASE WHEN sentiment_score < 0.4 THEN 'Negative'
                WHEN sentiment_score <= 0.6 THEN 'Neutral'
                WHEN sentiment_score > 0.6 THEN 'Positive' END AS sentiment_label,
           upper(left(sentiment, 1)) || lower(substr(sentiment, 2)) AS model_label
    FROM replies
)
SELECT *, sentiment_label = model_label AS labels_agree FROM scored
