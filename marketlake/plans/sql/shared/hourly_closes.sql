-- Each series' last price and greatest cap per hour.
-- uses: priced_quotes
SELECT id, vs_currency, date_trunc('hour', quote_time) AS hour_start,
       last(current_price ORDER BY quote_time, current_price) AS close_price,
       max(cap) AS cap
FROM priced_quotes
GROUP BY ALL
