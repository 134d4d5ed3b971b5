SELECT id, symbol, ingest_date,
       avg(current_price) AS avg_price,
       max(current_price) AS max_price,
       min(current_price) AS min_price,
       avg(total_volume) AS avg_total_volume,
       avg(market_cap) AS avg_market_cap,
       count(*) AS record_count
FROM silver_quotes
WHERE symbol IS NOT NULL AND ingest_date <> ''
GROUP BY ALL
