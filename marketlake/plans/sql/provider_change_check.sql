-- uses: priced_quotes, points
WITH questions AS (
    SELECT id, vs_currency, current_price,
           unnest([1, 24, 168]) AS horizon_hours,
           quote_time - to_hours(unnest([1, 24, 168])) AS start,
           unnest([price_change_percentage_1h_in_currency,
                   price_change_percentage_24h_in_currency,
                   price_change_percentage_7d_in_currency]) AS stated
    FROM priced_quotes
), compared AS (
    SELECT questions.*, abs((current_price / base.price - 1) * 100 - stated) AS gap
    FROM questions
    ASOF JOIN points AS base
      ON base.id = questions.id AND base.vs_currency = questions.vs_currency
     AND base.quote_time <= start
    WHERE isfinite(stated) AND base.quote_time >= start - INTERVAL 15 MINUTE
)
SELECT id, vs_currency, horizon_hours,
       count(*) AS compared_rows,
       count(*) FILTER (gap > 2) AS mismatched_rows,
       max(gap) AS max_gap
FROM compared
GROUP BY ALL
