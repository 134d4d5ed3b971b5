-- uses: quote_times, exchange_rates
SELECT id, quote_time::DATE AS quote_date,
       avg(current_price / rate) AS avg_price,
       max(current_price / rate) AS max_price,
       min(current_price / rate) AS min_price,
       avg(total_volume / rate) AS avg_total_volume,
       avg(market_cap / rate) AS avg_market_cap,
       count(*) AS record_count,
       count(units_per_usd) AS converted_count,
       count(*) - count(rate) AS unconverted_count
FROM (
    SELECT quotes.*, units_per_usd, if(quotes.vs_currency = 'usd', 1, units_per_usd) AS rate
    FROM (FROM quote_times WHERE landed IS NULL) AS quotes
    ASOF LEFT JOIN exchange_rates AS rates
        ON quotes.vs_currency = rates.vs_currency AND quote_time >= hour_start
)
GROUP BY ALL
