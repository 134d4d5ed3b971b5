-- uses: hourly_returns, market_hours
SELECT id, vs_currency,
       count(*) AS hour_count,
       CASE WHEN count(DISTINCT market_return) > 1
            THEN regr_slope(log_return, market_return) END AS beta,
       CASE WHEN count(DISTINCT market_return) > 1 AND count(DISTINCT log_return) > 1
            THEN corr(log_return, market_return) END AS correlation
FROM hourly_returns JOIN market_hours USING (vs_currency, hour_start)
WHERE weight IS NOT NULL
GROUP BY id, vs_currency
HAVING hour_count >= 24
