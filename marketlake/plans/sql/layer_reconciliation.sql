-- uses: bronze_quotes
WITH coins AS (
    SELECT ingest_date, ingest_hour, id,
           count(*) FILTER (side = 'file') AS files,
           count(*) FILTER (side = 'bronze') AS in_bronze,
           count(*) FILTER (side = 'silver') AS in_silver
    FROM (
        SELECT ingest_date, ingest_hour, id, 'silver' AS side FROM silver_quotes
        UNION ALL SELECT ingest_date, ingest_hour, id, 'bronze' FROM bronze_quotes
        UNION ALL SELECT ingest_date, ingest_hour, NULL, 'file' FROM bronze_files
    )
    GROUP BY ALL
)
SELECT ingest_date, ingest_hour,
       sum(files)::BIGINT AS file_count,
       sum(in_bronze)::BIGINT AS bronze_rows,
       sum(in_silver)::BIGINT AS silver_rows,
       count(id) FILTER (in_silver = 0) AS bronze_only_coins,
       count(id) FILTER (in_bronze = 0) AS silver_only_coins,
       CASE WHEN file_count = 0 THEN 'no_bronze'
            WHEN bronze_rows = 0 THEN 'no_quotes'
            WHEN silver_rows = 0 THEN 'not_loaded'
            WHEN bool_and(in_bronze = in_silver) THEN 'match'
            ELSE 'differs' END AS status
FROM coins
GROUP BY ingest_date, ingest_hour
