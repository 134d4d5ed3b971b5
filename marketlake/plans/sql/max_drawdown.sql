-- uses: points
SELECT id, vs_currency, drawdown, min(peak.quote_time) AS peak_time, peak_price,
       trough.quote_time AS trough_time, trough.price AS trough_price
FROM (
    SELECT *, 1 - price / peak_price AS drawdown
    FROM (
        SELECT *, max(price) OVER (PARTITION BY id, vs_currency ORDER BY quote_time) AS peak_price
        FROM points
    )
    QUALIFY row_number() OVER (PARTITION BY id, vs_currency ORDER BY drawdown DESC, quote_time) = 1
) AS trough
JOIN points AS peak USING (id, vs_currency)
WHERE peak.price = peak_price
GROUP BY ALL
