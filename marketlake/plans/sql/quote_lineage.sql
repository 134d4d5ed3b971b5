-- uses: receipts
WITH quotes AS (
    SELECT response_id, unnest(elements) AS quote, generate_subscripts(elements, 1) AS place
    FROM (SELECT *, json_extract(document, '$[*]') AS elements FROM receipts WHERE items > 0)
)
SELECT response_id, coalesce(place, 0)::INT AS element_number, watchlist_id,
       fetched AS fetched_at, object_key,
       quote ->> 'id' AS id,
       try_cast(quote ->> 'current_price' AS DOUBLE) AS current_price
FROM receipts LEFT JOIN (FROM quotes WHERE (quote ->> 'id') IS NOT NULL) USING (response_id)
