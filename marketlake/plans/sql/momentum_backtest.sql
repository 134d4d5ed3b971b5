-- uses: hourly_closes
WITH periods AS (
    SELECT *, lead(close_price) OVER (PARTITION BY id, vs_currency ORDER BY hour_start) AS next_close
    FROM hourly_closes
    QUALIFY next_close IS NOT NULL
), judged AS (
    SELECT own.*, coalesce(own.close_price > earlier.close_price, false) AS held
    FROM (
        SELECT *, hour_start - to_hours(lookback_hours) AS looks_at
        FROM (SELECT *, unnest([1, 24, 168]) AS lookback_hours FROM periods)
    ) AS own
    ASOF LEFT JOIN hourly_closes AS earlier
        ON own.id = earlier.id AND own.vs_currency = earlier.vs_currency
        AND own.looks_at >= earlier.hour_start
)
SELECT id, vs_currency, lookback_hours,
       count(*) AS period_count,
       count(*) FILTER (held) AS held_periods,
       count(*) FILTER (held AND NOT was_held) AS trade_count,
       product(if(held, next_close / close_price, 1)) AS strategy_growth,
       arg_max(next_close, hour_start) / arg_min(close_price, hour_start) AS hold_growth
FROM (
    SELECT *, lag(held, 1, false) OVER (
        PARTITION BY id, vs_currency, lookback_hours ORDER BY hour_start
    ) AS was_held
    FROM judged
)
GROUP BY ALL
