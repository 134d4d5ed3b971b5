-- uses: runs
SELECT run_id, ingest_date, ingest_hour,
       CASE WHEN skipped THEN 'skipped' ELSE 'started' END AS status,
       CASE WHEN skipped THEN 'raw_partition_missing' END AS reason,
       CASE WHEN skipped
            THEN printf('raw/ingest_date=%s/ingest_hour=%s/', ingest_date, ingest_hour)
       END AS prefix
FROM (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM bronze_files AS file
        WHERE file.ingest_date = runs.ingest_date
          AND file.ingest_hour = runs.ingest_hour
          AND file.landed_at <= runs.run_at
    ) AS skipped
    FROM runs
)
