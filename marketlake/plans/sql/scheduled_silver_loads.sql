-- uses: bronze_quotes, last_runs
SELECT * EXCLUDE (landed, last_run)
FROM bronze_quotes JOIN last_runs USING (ingest_date, ingest_hour)
WHERE landed <= last_run
