-- uses: quote_times
SELECT *, CASE WHEN ingest_date IS NULL THEN 'quarantined'
               WHEN ingest_date = old_date AND ingest_hour = old_hour THEN 'kept'
               ELSE 'moved' END AS refile_action
FROM (
    SELECT * EXCLUDE (landed, stated_time, filed_time, quote_time) REPLACE (
               strftime(quote_time, '%Y-%m-%d') AS ingest_date,
               strftime(quote_time, '%H') AS ingest_hour
           ),
           nullif(ingest_date, '') AS old_date,
           nullif(ingest_hour, '') AS old_hour
    FROM quote_times
    WHERE landed IS NULL
)
