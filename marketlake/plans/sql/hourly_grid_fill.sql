-- uses: hourly_closes
SELECT grid.*, close_price AS price,
       date_diff('hour', known.hour_start, grid.hour_start)::INT AS hours_carried
FROM (
    SELECT id, vs_currency,
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hourly_closes
    GROUP BY id, vs_currency
) AS grid
ASOF JOIN hourly_closes AS known USING (id, vs_currency, hour_start)
