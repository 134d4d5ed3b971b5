-- uses: daily_closes
SELECT id, vs_currency, quote_date, close_price,
       (growth - 1) * 100 AS change_pct,
       avg(close_price) OVER last_week AS mean_7d,
       count(*) OVER last_week::INT AS days_in_window,
       row_number() OVER (PARTITION BY id, vs_currency, streak ORDER BY quote_date)::INT - 1
           AS rising_days
FROM (
    SELECT *, count(*) FILTER (growth IS NULL OR growth <= 1)
                  OVER (PARTITION BY id, vs_currency ORDER BY quote_date) AS streak
    FROM daily_closes
)
WINDOW last_week AS (
    PARTITION BY id, vs_currency ORDER BY quote_date
    RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW
)
