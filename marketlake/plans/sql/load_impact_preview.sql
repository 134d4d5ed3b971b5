-- uses: reloaded_quotes
WITH sides AS (
    SELECT side, id, symbol, ingest_date, ingest_hour::INT AS ingest_hour,
           [avg(current_price), max(current_price), min(current_price),
            avg(total_volume), avg(market_cap), count(*)] AS figures
    FROM (
        SELECT *, 'stored' AS side FROM silver_quotes
        UNION ALL SELECT *, 'expected' FROM reloaded_quotes
    )
    WHERE symbol IS NOT NULL AND ingest_date <> '' AND regexp_full_match(ingest_hour, '[+-]?\d+')
    GROUP BY ALL
), compared AS (
    SELECT *, list_bool_and([
        before[n] IS NOT DISTINCT FROM after[n]
        OR coalesce(abs(before[n] / after[n] - 1) <= 1e-9, false)
        FOR n IN range(1, 7)
    ]) AS agrees
    FROM (
        SELECT id, symbol, ingest_date, ingest_hour,
               any_value(figures) FILTER (side = 'stored') AS before,
               any_value(figures) FILTER (side = 'expected') AS after
        FROM sides
        GROUP BY id, symbol, ingest_date, ingest_hour
    )
)
SELECT id, symbol, ingest_date, ingest_hour,
       CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END AS fate,
       before[1] AS old_avg_price,
       before[2] AS old_max_price,
       before[3] AS old_min_price,
       before[4] AS old_avg_total_volume,
       before[5] AS old_avg_market_cap,
       before[6]::BIGINT AS old_record_count,
       after[1] AS new_avg_price,
       after[2] AS new_max_price,
       after[3] AS new_min_price,
       after[4] AS new_avg_total_volume,
       after[5] AS new_avg_market_cap,
       after[6]::BIGINT AS new_record_count
FROM compared
WHERE NOT agrees
