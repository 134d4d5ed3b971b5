-- uses: points
SELECT id, vs_currency, quote_time, price,
       max(price) OVER last_day AS rolling_high,
       min(price) OVER last_day AS rolling_low,
       count(*) OVER last_day AS point_count
FROM points
WINDOW last_day AS (
    PARTITION BY id, vs_currency ORDER BY epoch_us(quote_time)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)
