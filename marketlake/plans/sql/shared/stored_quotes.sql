-- Silver as it reads back from its folders, where an empty partition value is null.
SELECT * REPLACE (nullif(ingest_date, '') AS ingest_date, nullif(ingest_hour, '') AS ingest_hour)
FROM silver_quotes
