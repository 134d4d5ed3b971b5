-- uses: bronze_quotes
SELECT grain, id, symbol, ingest_date, hour AS ingest_hour,
       avg(current_price) AS avg_price,
       max(current_price) AS max_price,
       min(current_price) AS min_price,
       avg(total_volume) AS avg_total_volume,
       avg(market_cap) AS avg_market_cap,
       count(*) AS record_count
FROM (
    SELECT *, 'hour' AS grain, ingest_hour::INT AS hour
    FROM bronze_quotes
    WHERE regexp_full_match(ingest_hour, '[+-]?\d+')
    UNION ALL
    SELECT *, 'day', NULL FROM bronze_quotes
)
WHERE symbol IS NOT NULL
GROUP BY grain, id, symbol, ingest_date, hour
