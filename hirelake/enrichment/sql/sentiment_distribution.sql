-- The replies per sentiment label, largest first.
WITH replies AS (SELECT DISTINCT * FROM text_analyses)
SELECT upper(left(sentiment, 1)) || lower(substr(sentiment, 2)) AS sentiment_label,
       count(*) AS postings,
       row_number() OVER (ORDER BY postings DESC, sentiment_label)::INTEGER AS label_rank
FROM replies WHERE sentiment IS NOT NULL GROUP BY sentiment_label
