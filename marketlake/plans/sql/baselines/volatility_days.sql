-- The days that volatility_forecast trains on or holds out.
-- uses: hourly_returns
SELECT id, vs_currency, hour_start::DATE AS quote_date,
       avg(abs(log_return)) AS actual,
       dense_rank() OVER (ORDER BY quote_date DESC) <= 3 AS held_out,
       quote_date - lag(quote_date) OVER (PARTITION BY id, vs_currency ORDER BY quote_date)
           AS days_since
FROM hourly_returns
GROUP BY id, vs_currency, quote_date
HAVING count(*) >= 12 AND actual > 0
