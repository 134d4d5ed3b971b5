-- The prices whose quantiles approx_price_quantiles estimates.
SELECT id, vs_currency, ingest_date, list(current_price) AS prices
FROM silver_quotes
WHERE vs_currency IS NOT NULL AND ingest_date IS NOT NULL
  AND current_price > 0 AND isfinite(current_price)
GROUP BY ALL
