-- uses: dated_quotes
SELECT id, vs_currency, ingest_date, day_volume,
       avg(day_volume) OVER week_before AS baseline_volume,
       count(*) OVER week_before::INT AS baseline_days,
       day_volume / baseline_volume AS ratio
FROM (
    SELECT id, vs_currency, ingest_date, day, avg(total_volume) AS day_volume
    FROM dated_quotes
    WHERE vs_currency IS NOT NULL AND total_volume > 0 AND isfinite(total_volume)
    GROUP BY ALL
)
WINDOW week_before AS (
    PARTITION BY id, vs_currency ORDER BY day
    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY baseline_days >= 3 AND ratio > 2.5
