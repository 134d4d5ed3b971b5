-- uses: stored_quotes, timed_quotes
SELECT 'silver' AS table_name, ingest_date, ingest_hour, count(*) AS row_count
FROM stored_quotes
GROUP BY ALL
UNION ALL
SELECT 'hourly_aggregates', ingest_date, ingest_hour::INT::TEXT, count(DISTINCT (id, symbol))
FROM silver_quotes
WHERE symbol IS NOT NULL AND ingest_date <> '' AND regexp_full_match(ingest_hour, '[+-]?\d+')
GROUP BY ALL
UNION ALL
SELECT 'daily_aggregates', ingest_date, NULL, count(DISTINCT (id, symbol))
FROM silver_quotes
WHERE symbol IS NOT NULL AND ingest_date <> ''
GROUP BY ingest_date
UNION ALL
SELECT 'latest_snapshot', NULL, NULL, count(DISTINCT id) FROM timed_quotes
