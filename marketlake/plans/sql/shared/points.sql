-- Each distinct time of a series, with its highest price.
-- uses: priced_quotes
SELECT id, vs_currency, quote_time, max(current_price) AS price FROM priced_quotes GROUP BY ALL
