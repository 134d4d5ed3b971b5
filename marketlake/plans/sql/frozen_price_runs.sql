-- uses: points
SELECT id, vs_currency, min(quote_time) AS run_start, max(quote_time) AS run_end, price,
       count(*) AS point_count
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY id, vs_currency ORDER BY quote_time)
           - row_number() OVER (PARTITION BY id, vs_currency, price ORDER BY quote_time) AS run
    FROM points
)
GROUP BY id, vs_currency, price, run
HAVING point_count >= 3 AND run_end >= run_start + INTERVAL 1 HOUR
