-- uses: bronze_quotes
SELECT * EXCLUDE (landed) FROM bronze_quotes WHERE ingest_date = '2024-03-01' AND ingest_hour = '07'
