-- uses: points
SELECT id, vs_currency, date_trunc('hour', quote_time) AS hour_start,
       arg_min(price, quote_time) AS open_price,
       max(price) AS high_price,
       min(price) AS low_price,
       arg_max(price, quote_time) AS close_price,
       count(*) AS point_count
FROM points
GROUP BY ALL
