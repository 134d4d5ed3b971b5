-- uses: dated_quotes
SELECT id, vs_currency, grain, period_start,
       avg(current_price) AS avg_price,
       max(current_price) AS max_price,
       min(current_price) AS min_price,
       avg(total_volume) AS avg_total_volume,
       avg(market_cap) AS avg_market_cap,
       count(*) AS record_count
FROM (
    SELECT *,
           unnest(['day', 'week', 'month', 'all']) AS grain,
           unnest([day, date_trunc('week', day), date_trunc('month', day), first_day])::DATE
               AS period_start
    FROM (SELECT *, min(day) OVER (PARTITION BY id, vs_currency) AS first_day FROM dated_quotes)
)
WHERE vs_currency IS NOT NULL
GROUP BY ALL
