-- Each currency's cap-weighted return per hour.
-- uses: hourly_returns
SELECT vs_currency, hour_start,
       count(*) AS member_count,
       count(*) FILTER (log_return > 0) AS advancers,
       count(*) FILTER (log_return < 0) AS decliners,
       sum(weight * log_return) / sum(weight) AS market_return
FROM hourly_returns
WHERE weight IS NOT NULL
GROUP BY ALL
