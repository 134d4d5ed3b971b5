-- The timed rows of both layers. `age` orders them newest first and then greatest first, and
-- `landed` is null for those of Silver.
-- uses: quote_times
SELECT * EXCLUDE (stated_time, filed_time),
       dense_rank() OVER (
           ORDER BY quote_time DESC, ingest_ts_utc DESC, ingest_date DESC, ingest_hour DESC,
                    source DESC, endpoint DESC, vs_currency DESC, id DESC, symbol DESC, name DESC,
                    current_price DESC, market_cap DESC, market_cap_rank DESC, total_volume DESC,
                    high_24h DESC, low_24h DESC, price_change_24h DESC,
                    price_change_percentage_1h_in_currency DESC,
                    price_change_percentage_24h_in_currency DESC,
                    price_change_percentage_7d_in_currency DESC
       ) AS age
FROM quote_times
WHERE quote_time IS NOT NULL
