-- uses: hourly_returns
SELECT id, vs_currency, hour_start::DATE AS quote_date,
       count(*)::INT AS return_count,
       sqrt(sum(log_return * log_return)) AS volatility,
       min(log_return) AS worst_return,
       max(log_return) AS best_return
FROM hourly_returns
GROUP BY ALL
