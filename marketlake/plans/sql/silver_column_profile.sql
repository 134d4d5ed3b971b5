WITH texts AS (
    SELECT column_name,
           count(*) AS row_count,
           count(*) - count(cell) AS null_count,
           count(DISTINCT cell) AS distinct_count,
           max(length(cell))::INT AS max_length
    FROM silver_quotes UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        ingest_ts_utc, ingest_date, ingest_hour, source, endpoint, vs_currency, id, symbol, name
    ))
    GROUP BY column_name
), numbers AS (
    SELECT column_name,
           count(*) AS row_count,
           count(*) - count(cell) AS null_count,
           count(DISTINCT cell) AS distinct_count,
           min(cell) FILTER (isfinite(cell)) AS min_value,
           max(cell) FILTER (isfinite(cell)) AS max_value
    FROM silver_quotes UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h,
        price_change_24h, price_change_percentage_1h_in_currency,
        price_change_percentage_24h_in_currency, price_change_percentage_7d_in_currency
    ))
    GROUP BY column_name
)
SELECT * FROM numbers UNION ALL BY NAME SELECT * FROM texts
