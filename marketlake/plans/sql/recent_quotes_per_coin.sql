-- uses: ranked_quotes
SELECT id, row_number() OVER (PARTITION BY id ORDER BY age)::INT AS recency,
       quote_time, vs_currency, symbol, current_price
FROM ranked_quotes
WHERE landed IS NULL
QUALIFY recency <= 12
