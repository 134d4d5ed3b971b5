-- uses: reloaded_quotes
SELECT id, symbol, ingest_date, ingest_hour::INT AS ingest_hour,
       avg(current_price) AS avg_price,
       max(current_price) AS max_price,
       min(current_price) AS min_price,
       avg(total_volume) AS avg_total_volume,
       avg(market_cap) AS avg_market_cap,
       count(*) AS record_count
FROM reloaded_quotes
WHERE symbol IS NOT NULL AND ingest_date <> '' AND regexp_full_match(ingest_hour, '[+-]?\d+')
GROUP BY ALL
