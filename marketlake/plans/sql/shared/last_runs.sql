-- The time of the last run for each folder.
-- uses: runs
SELECT ingest_date, ingest_hour, make_timestamp(epoch_us(max(run_at))) AS last_run
FROM runs
GROUP BY ALL
