-- uses: newest_quotes
SELECT * REPLACE (nullif(ingest_date, '') AS ingest_date, nullif(ingest_hour, '') AS ingest_hour)
FROM newest_quotes
