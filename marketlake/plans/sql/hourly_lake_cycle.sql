-- uses: runs, quote_times
WITH loaded AS (
    -- The Bronze rows in Silver after each run: those that the last run for their folder so far saw.
    SELECT run_id, quotes.*
    FROM (
        SELECT now.run_id, past.ingest_date, past.ingest_hour, max(past.run_at) AS loaded_at
        FROM runs AS now JOIN runs AS past ON past.run_at <= now.run_at
        GROUP BY ALL
    )
    JOIN quote_times AS quotes USING (ingest_date, ingest_hour)
    WHERE landed <= loaded_at
), held AS (
    SELECT * FROM loaded
    UNION ALL
    SELECT * FROM (SELECT run_id, quotes.* FROM runs, quote_times AS quotes WHERE landed IS NULL)
    ANTI JOIN loaded USING (run_id, ingest_date, ingest_hour)
), latest AS (
    SELECT run_id, id, current_price AS latest_price
    FROM held
    WHERE quote_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, id
        ORDER BY quote_time DESC, ingest_ts_utc DESC, nullif(ingest_date, '') DESC,
                 nullif(ingest_hour, '') DESC, source DESC, endpoint DESC, vs_currency DESC,
                 symbol DESC, name DESC, current_price DESC
    ) = 1
), figures AS (
    SELECT run_id, ingest_date, id, symbol,
           count(*) FILTER (in_hour) AS hour_count,
           avg(current_price) FILTER (in_hour) AS hour_avg_price,
           count(*) AS day_count,
           avg(current_price) AS day_avg_price
    FROM (
        SELECT held.*, try_cast(held.ingest_hour AS INT) = runs.ingest_hour::INT AS in_hour
        FROM held JOIN runs USING (run_id, ingest_date)
    )
    WHERE symbol IS NOT NULL
    GROUP BY ALL
)
SELECT figures.*, latest_price FROM figures LEFT JOIN latest USING (run_id, id)
