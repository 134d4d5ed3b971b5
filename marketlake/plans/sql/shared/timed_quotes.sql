-- The Silver rows that have a time.
-- uses: quote_times
SELECT * EXCLUDE (landed, stated_time, filed_time)
FROM quote_times
WHERE landed IS NULL AND quote_time IS NOT NULL
