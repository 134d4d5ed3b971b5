-- uses: market_hours
SELECT *,
       100 * exp(sum(market_return) OVER (PARTITION BY vs_currency ORDER BY hour_start))
           AS index_level
FROM market_hours
