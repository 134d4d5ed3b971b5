-- uses: quote_times, ranked_quotes
SELECT *
FROM (
    SELECT * EXCLUDE (landed, quote_time, age), count(*) OVER same_quote AS copies
    FROM ranked_quotes
    WHERE landed IS NULL
      AND ingest_ts_utc IN (SELECT ingest_ts_utc FROM quote_times WHERE stated_time IS NOT NULL)
    WINDOW same_quote AS (PARTITION BY id, vs_currency, quote_time)
    QUALIFY row_number() OVER (same_quote ORDER BY age) = 1
    UNION ALL
    SELECT * EXCLUDE (landed, stated_time, filed_time, quote_time), count(*)
    FROM quote_times
    WHERE landed IS NULL AND stated_time IS NULL
    GROUP BY ALL
)
