-- The log return of each hour that follows a close, weighted by the earlier hour's cap.
-- uses: hourly_closes
SELECT id, vs_currency, later.hour_start, later.close_price,
       ln(later.close_price / earlier.close_price) AS log_return,
       earlier.cap AS weight
FROM hourly_closes AS later
JOIN hourly_closes AS earlier USING (id, vs_currency)
WHERE later.hour_start = earlier.hour_start + INTERVAL 1 HOUR
