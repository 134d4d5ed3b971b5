-- Each series' last price per day, and its ratio to that of the day before.
-- uses: points
SELECT *,
       close_price / max(close_price) OVER (
           PARTITION BY id, vs_currency ORDER BY quote_date
           RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
       ) AS growth
FROM (
    SELECT id, vs_currency, quote_time::DATE AS quote_date,
           arg_max(price, quote_time) AS close_price
    FROM points
    GROUP BY ALL
)
