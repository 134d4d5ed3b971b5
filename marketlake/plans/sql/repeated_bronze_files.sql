-- uses: envelopes
SELECT object_key, ingest_date, ingest_hour,
       landed AS landed_at,
       len(ids) AS quote_count,
       first_value(object_key) OVER (same_text ORDER BY landed_at, object_key) AS original_key,
       count(*) OVER same_text AS copies
FROM envelopes
WHERE len(ids) > 0
WINDOW same_text AS (PARTITION BY content)
QUALIFY object_key <> original_key
