-- uses: points
SELECT id, vs_currency, quote_time, price,
       median(price) OVER around AS median_price,
       price / median_price AS ratio
FROM points
WINDOW around AS (
    PARTITION BY id, vs_currency ORDER BY quote_time ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
)
QUALIFY count(*) OVER around >= 5 AND (ratio > 1.5 OR ratio < 0.6)
