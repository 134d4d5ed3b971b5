-- The rows of silver_compaction without their number of files.
-- uses: stored_quotes
SELECT ingest_date,
       count(*) AS row_count,
       count(DISTINCT ingest_hour) AS hour_count,
       count(DISTINCT nullif(id, '')) AS coin_count,
       sum(current_price) FILTER (current_price > 0 AND isfinite(current_price)) AS price_sum
FROM stored_quotes
GROUP BY ingest_date
