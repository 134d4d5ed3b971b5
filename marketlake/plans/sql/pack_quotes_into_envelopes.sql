SELECT ingest_ts_utc, ingest_date, ingest_hour, source, endpoint, vs_currency,
       count(*) AS item_count,
       string_agg(id, ',' ORDER BY market_cap DESC NULLS LAST, id) AS ids
FROM silver_quotes
GROUP BY ALL
