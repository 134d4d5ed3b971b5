-- The rows of all tables of quotes with their stated time, their partition's and the one in force.
-- uses: bronze_quotes
SELECT * EXCLUDE (bare), coalesce(stated_time, filed_time) AS quote_time
FROM (
    SELECT *,
           make_timestamp(epoch_us(try_cast(CASE
               WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d[T ][\d:.]+[+-][\d:]+') THEN bare
               WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d[T ][\d:.]+') THEN bare || '+00:00'
               WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') THEN bare || ' 00:00:00+00:00'
           END AS TIMESTAMPTZ))) AS stated_time,
           CASE WHEN regexp_full_match(ingest_date, '\d{4}-\d\d-\d\d')
                 AND regexp_full_match(ingest_hour, '[01]?\d|2[0-3]')
                THEN try_cast(ingest_date AS TIMESTAMP) + to_hours(ingest_hour::INT)
           END AS filed_time
    FROM (
        SELECT *, replace(trim(ingest_ts_utc), 'Z', '') AS bare
        FROM (
            SELECT * FROM silver_quotes
            UNION ALL BY NAME SELECT * FROM bronze_quotes
            UNION ALL BY NAME SELECT *, true AS swept FROM market_sweeps
        )
    )
)
