-- uses: points
SELECT id, vs_currency,
       lag(quote_time) OVER (PARTITION BY id, vs_currency ORDER BY quote_time) AS gap_start,
       quote_time AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 300000000 - 1 AS missed_polls
FROM points
QUALIFY gap_end > gap_start + INTERVAL 15 MINUTE
