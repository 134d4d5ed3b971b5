-- uses: stored_quotes, envelopes
SELECT ingest_ts_utc, ingest_date, ingest_hour, vs_currency, id, current_price, market_cap,
       NULL::DOUBLE AS circulating_supply, NULL::TEXT AS last_updated, NULL::BOOLEAN AS verified
FROM stored_quotes
UNION ALL
SELECT document ->> 'ingest_ts_utc', ingest_date, ingest_hour, document ->> 'vs_currency',
       quote ->> 'id',
       try_cast(quote ->> 'current_price' AS DOUBLE),
       try_cast(quote ->> 'market_cap' AS DOUBLE),
       try_cast(quote ->> 'circulating_supply' AS DOUBLE),
       quote ->> 'last_updated',
       CASE WHEN json_type(quote, '$.verified') = 'BOOLEAN' THEN (quote ->> 'verified') = 'true' END
FROM (
    SELECT *, unnest(elements) AS quote
    FROM envelopes ANTI JOIN stored_quotes USING (ingest_date, ingest_hour)
)
WHERE (quote ->> 'id') IS NOT NULL
