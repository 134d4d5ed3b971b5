SELECT ingest_date, wait_minutes,
       count(DISTINCT ingest_hour) AS hour_count,
       count(DISTINCT ingest_hour) FILTER (delay > to_minutes(wait_minutes)) AS incomplete_hours,
       count(*) AS file_count,
       count(*) FILTER (delay > to_minutes(wait_minutes)) AS missed_files
FROM (
    SELECT ingest_date, ingest_hour, unnest([0, 5, 15, 60, 240]) AS wait_minutes,
           make_timestamp(epoch_us(landed_at))
           - (try_cast(ingest_date AS TIMESTAMP) + to_hours(ingest_hour::INT + 1)) AS delay
    FROM bronze_files
    WHERE regexp_full_match(ingest_date, '\d{4}-\d\d-\d\d')
      AND regexp_full_match(ingest_hour, '[01]?\d|2[0-3]')
)
WHERE delay IS NOT NULL
GROUP BY ingest_date, wait_minutes
