-- uses: points
SELECT id, vs_currency, quote_time::DATE AS quote_date,
       sum(price * held) / sum(held) AS weighted_price,
       sum(held) / 1e6 AS covered_seconds
FROM (
    SELECT *, epoch_us(least(
        lead(quote_time) OVER (PARTITION BY id, vs_currency ORDER BY quote_time),
        quote_time + INTERVAL 1 HOUR,
        quote_time::DATE + INTERVAL 1 DAY
    )) - epoch_us(quote_time) AS held
    FROM points
)
GROUP BY ALL
