-- The responses that land, each with its object key.
-- uses: responses
SELECT *, printf('raw/ingest_date=%s/ingest_hour=%s/markets_%s%02x.json', ingest_date, ingest_hour,
                 stem, row_number() OVER (PARTITION BY stem ORDER BY response_id) - 1) AS object_key
FROM (
    SELECT *, strftime(fetched, '%Y%m%d_%H%M%S_') || left(md5(response_id::TEXT), 6) AS stem
    FROM responses
    WHERE lands
)
