-- Each coin with a usable cap once per listing, with its place there.
SELECT *,
       row_number() OVER (PARTITION BY listed_at, vs_currency ORDER BY cap DESC, id)::INT AS place
FROM (
    SELECT make_timestamp(epoch_us(listed_at)) AS listed_at, vs_currency, id, max(market_cap) AS cap
    FROM market_listings
    WHERE id IS NOT NULL AND market_cap > 0 AND isfinite(market_cap)
    GROUP BY ALL
)
