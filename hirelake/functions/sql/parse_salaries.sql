-- Every posting's salary range with its two bounds.
WITH sides AS (
    SELECT *,
           translate(left(salary_range, 255), '$Kk ', '') AS bare,
           nullif(strpos(bare, '-'), 0) AS hyphen,
           [CASE WHEN regexp_full_match(side, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                 THEN TRY_CAST(TRY_CAST(side AS DECIMAL(30,2)) * 1000 AS DECIMAL(18,2)) END
            FOR side IN [left(bare, hyphen - 1), substr(bare, hyphen + 1)]] AS bounds
    FROM raw_postings
)
SELECT ingest_seq, salary_range, bounds[1] AS salary_min, bounds[2] AS salary_max FROM sides
