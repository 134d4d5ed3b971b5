-- uses: hourly_closes
SELECT *,
       CASE WHEN fast_average / slow_average > 1.001 THEN 'up'
            WHEN fast_average / slow_average < 0.999 THEN 'down'
            ELSE 'flat' END AS trend
FROM (
    SELECT id, vs_currency, hour_start,
           list_reduce(so_far, lambda mean, price: 2 / 13 * price + 11 / 13 * mean) AS fast_average,
           list_reduce(so_far, lambda mean, price: 2 / 27 * price + 25 / 27 * mean) AS slow_average
    FROM (
        SELECT *,
               list(close_price) OVER (PARTITION BY id, vs_currency ORDER BY hour_start) AS so_far
        FROM hourly_closes
    )
)
