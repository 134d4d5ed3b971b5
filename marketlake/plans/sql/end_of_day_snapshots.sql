-- uses: ranked_quotes, timed_quotes
SELECT snapshot_date, id, quote_time, vs_currency, symbol, current_price, market_cap
FROM (SELECT DISTINCT quote_time::DATE AS snapshot_date FROM timed_quotes)
JOIN ranked_quotes ON quote_time::DATE <= snapshot_date
WHERE landed IS NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY age) = 1
