-- uses: row_times
WITH days AS (
    SELECT id, vs_currency, quote_time::DATE AS quote_date,
           median(market_cap / current_price) AS supply, median(current_price) AS price
    FROM row_times
    WHERE swept AND vs_currency IS NOT NULL AND quote_time IS NOT NULL
      AND current_price > 0 AND isfinite(current_price) AND market_cap > 0 AND isfinite(market_cap)
    GROUP BY ALL
), ratios AS (
    SELECT id, vs_currency, quote_date, lag(quote_date) OVER by_day AS previous_date, supply,
           supply / lag(supply) OVER by_day AS supply_ratio,
           price / lag(price) OVER by_day AS price_ratio
    FROM days
    WINDOW by_day AS (PARTITION BY id, vs_currency ORDER BY quote_date)
)
SELECT *, CASE WHEN supply_ratio NOT BETWEEN 2 / 3 AND 3 / 2
                AND supply_ratio * price_ratio BETWEEN 2 / 3 AND 3 / 2 THEN 'redenomination'
               WHEN supply_ratio > 1 THEN 'issuance'
               ELSE 'burn' END AS change_kind
FROM ratios
WHERE supply_ratio > 1.05 OR supply_ratio < 0.95
