-- The Silver rows that Bronze gives, each with the time at which its file landed.
-- uses: envelopes
SELECT document ->> 'ingest_ts_utc' AS ingest_ts_utc,
       ingest_date,
       ingest_hour,
       document ->> 'source' AS source,
       document ->> 'endpoint' AS endpoint,
       document ->> 'vs_currency' AS vs_currency,
       quote ->> 'id' AS id,
       quote ->> 'symbol' AS symbol,
       quote ->> 'name' AS name,
       try_cast(quote ->> 'current_price' AS DOUBLE) AS current_price,
       try_cast(quote ->> 'market_cap' AS DOUBLE) AS market_cap,
       try_cast(trunc(try_cast(quote ->> 'market_cap_rank' AS DOUBLE)) AS INT) AS market_cap_rank,
       try_cast(quote ->> 'total_volume' AS DOUBLE) AS total_volume,
       try_cast(quote ->> 'high_24h' AS DOUBLE) AS high_24h,
       try_cast(quote ->> 'low_24h' AS DOUBLE) AS low_24h,
       try_cast(quote ->> 'price_change_24h' AS DOUBLE) AS price_change_24h,
       try_cast(quote ->> 'price_change_percentage_1h_in_currency' AS DOUBLE)
           AS price_change_percentage_1h_in_currency,
       try_cast(quote ->> 'price_change_percentage_24h_in_currency' AS DOUBLE)
           AS price_change_percentage_24h_in_currency,
       try_cast(quote ->> 'price_change_percentage_7d_in_currency' AS DOUBLE)
           AS price_change_percentage_7d_in_currency,
       landed
FROM (SELECT *, unnest(elements) AS quote FROM envelopes)
WHERE (quote ->> 'id') IS NOT NULL
