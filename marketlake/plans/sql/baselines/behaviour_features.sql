-- The rows of coin_behaviour_clusters without their cluster.
-- uses: hourly_returns, priced_quotes
SELECT id, vs_currency, ln(move) AS log_move, ln(turnover) AS log_turnover
FROM (
    SELECT id, vs_currency, avg(abs(log_return)) AS move
    FROM hourly_returns
    GROUP BY id, vs_currency
    HAVING count(*) >= 24 AND move > 0
)
JOIN (
    SELECT id, vs_currency, avg(total_volume / cap) AS turnover
    FROM priced_quotes
    WHERE total_volume > 0 AND isfinite(total_volume) AND cap IS NOT NULL
    GROUP BY ALL
) USING (id, vs_currency)
