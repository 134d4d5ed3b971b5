-- uses: newest_quotes
SELECT id, symbol, current_price AS latest_price, history.* EXCLUDE (id)
FROM newest_quotes
JOIN (
    SELECT id,
           count(*) AS silver_rows,
           count(DISTINCT ingest_date) FILTER (keyed) AS days_quoted,
           count(DISTINCT (ingest_date, try_cast(ingest_hour AS INT)))
               FILTER (keyed AND regexp_full_match(ingest_hour, '[+-]?\d+')) AS hours_quoted,
           max(current_price) FILTER (keyed) AS highest_price,
           min(current_price) FILTER (keyed) AS lowest_price
    FROM (SELECT *, symbol IS NOT NULL AND ingest_date IS NOT NULL AS keyed FROM silver_quotes)
    GROUP BY id
) AS history USING (id)
