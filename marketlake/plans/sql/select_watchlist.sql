-- uses: members
SELECT * REPLACE (make_timestamp(epoch_us(listed_at)) AS listed_at)
FROM market_listings
JOIN (
    SELECT id, vs_currency, count(*) AS watchlist_count FROM members GROUP BY ALL
) USING (id, vs_currency)
