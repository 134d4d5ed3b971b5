-- uses: priced_quotes
SELECT id, vs_currency, window_start,
       min(current_price) AS low_price,
       max(current_price) AS high_price,
       count(*) AS quote_count
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, quote_time) - to_minutes(unnest([0, 15, 30, 45]))
                  AS window_start
    FROM priced_quotes
)
GROUP BY id, vs_currency, window_start
HAVING high_price / low_price > 1.05
