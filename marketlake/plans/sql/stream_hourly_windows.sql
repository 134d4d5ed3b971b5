-- uses: quote_times
WITH punctual AS (
    SELECT *, date_trunc('hour', quote_time) AS window_start
    FROM quote_times
    WHERE symbol IS NOT NULL AND landed < window_start + INTERVAL 70 MINUTE
)
SELECT id, symbol, window_start,
       avg(current_price) AS avg_price,
       max(current_price) AS max_price,
       min(current_price) AS min_price,
       avg(total_volume) AS avg_total_volume,
       avg(market_cap) AS avg_market_cap,
       count(*) AS record_count
FROM punctual
WHERE window_start + INTERVAL 70 MINUTE <= (SELECT max(quote_time) FROM punctual)
GROUP BY ALL
