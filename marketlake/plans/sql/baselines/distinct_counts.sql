-- The counts that approx_distinct_counts estimates.
-- uses: dated_quotes
SELECT DISTINCT ingest_date,
       count(*) OVER today AS row_count,
       count(DISTINCT id) OVER today AS coins,
       count(DISTINCT ingest_ts_utc) OVER today AS polls,
       count(DISTINCT id) OVER last_week AS coins_7d,
       count(DISTINCT ingest_ts_utc) OVER last_week AS polls_7d
FROM dated_quotes
WINDOW today AS (PARTITION BY day), last_week AS (ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
