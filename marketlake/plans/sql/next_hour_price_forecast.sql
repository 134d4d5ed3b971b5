-- uses: hourly_returns
SELECT fits.*, last_hour + INTERVAL 1 HOUR AS forecast_hour,
       last_close * exp(intercept + slope * last_return) AS forecast_price
FROM (
    SELECT id, vs_currency,
           count(*) AS pair_count,
           regr_intercept(later.log_return, earlier.log_return) AS intercept,
           regr_slope(later.log_return, earlier.log_return) AS slope
    FROM hourly_returns AS later JOIN hourly_returns AS earlier USING (id, vs_currency)
    WHERE later.hour_start = earlier.hour_start + INTERVAL 1 HOUR
    GROUP BY id, vs_currency
    HAVING pair_count >= 48 AND count(DISTINCT earlier.log_return) > 1
) AS fits
JOIN (
    SELECT id, vs_currency,
           max(hour_start) AS last_hour,
           arg_max(close_price, hour_start) AS last_close,
           arg_max(log_return, hour_start) AS last_return
    FROM hourly_returns
    GROUP BY ALL
) USING (id, vs_currency)
