-- The timed Silver rows with a currency and a usable price.
-- uses: timed_quotes
SELECT *, CASE WHEN market_cap > 0 AND isfinite(market_cap) THEN market_cap END AS cap
FROM timed_quotes
WHERE vs_currency IS NOT NULL AND current_price > 0 AND isfinite(current_price)
