-- uses: listed_coins
WITH pages AS (
    SELECT listed_at, vs_currency, id, place FROM listed_coins WHERE place <= 250
), previous_pages AS (
    SELECT next_listing AS listed_at, vs_currency, id, place AS previous_place
    FROM pages
    JOIN (
        SELECT *, lead(listed_at) OVER (PARTITION BY vs_currency ORDER BY listed_at) AS next_listing
        FROM (SELECT DISTINCT listed_at, vs_currency FROM pages)
    ) USING (listed_at, vs_currency)
    WHERE next_listing IS NOT NULL
)
SELECT listed_at, vs_currency, id, place, previous_place,
       CASE WHEN previous_place IS NULL THEN 'entered'
            WHEN place IS NULL THEN 'left'
            WHEN place < previous_place THEN 'up'
            ELSE 'down' END AS movement
FROM pages FULL JOIN previous_pages USING (listed_at, vs_currency, id)
WHERE place IS DISTINCT FROM previous_place
