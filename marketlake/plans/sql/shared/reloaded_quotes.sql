-- Stored Silver after each Bronze folder with quotes has replaced its partition.
-- uses: stored_quotes, bronze_quotes
SELECT * FROM stored_quotes ANTI JOIN bronze_quotes USING (ingest_date, ingest_hour)
UNION ALL
SELECT * EXCLUDE (landed) FROM bronze_quotes
