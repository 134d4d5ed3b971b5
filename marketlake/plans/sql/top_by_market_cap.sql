SELECT make_timestamp(epoch_us(listed_at)) AS listed_at, vs_currency,
       row_number() OVER (
           PARTITION BY listed_at, vs_currency
           ORDER BY market_cap DESC NULLS LAST, id, current_price DESC NULLS LAST
       )::INT AS place,
       id, current_price, market_cap
FROM market_listings
WHERE id IS NOT NULL
QUALIFY place <= 250
