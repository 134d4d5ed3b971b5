-- uses: responses
WITH quotes AS (
    SELECT fetched, ingest_date, ingest_hour, vs_currency,
           quote ->> 'id' AS id,
           quote ->> 'symbol' AS symbol,
           quote ->> 'name' AS name,
           try_cast(quote ->> 'current_price' AS DOUBLE) AS current_price,
           try_cast(quote ->> 'total_volume' AS DOUBLE) AS total_volume,
           try_cast(quote ->> 'market_cap' AS DOUBLE) AS market_cap
    FROM (SELECT *, unnest(json_extract(document, '$[*]')) AS quote FROM responses WHERE lands)
)
SELECT id, symbol, ingest_date,
       avg(current_price) AS avg_price,
       max(current_price) AS max_price,
       min(current_price) AS min_price,
       avg(total_volume) AS avg_total_volume,
       avg(market_cap) AS avg_market_cap,
       count(*) AS record_count,
       count(DISTINCT ingest_hour) AS hours_quoted,
       latest_price
FROM (
    SELECT *, first_value(current_price) OVER (
        PARTITION BY id
        ORDER BY fetched DESC, vs_currency DESC, symbol DESC, name DESC, current_price DESC
    ) AS latest_price
    FROM quotes
)
WHERE id IS NOT NULL AND symbol IS NOT NULL
GROUP BY ALL
