SELECT ingest_date, rule.key AS rule_name,
       count(*) AS checked_rows,
       count(*) FILTER (rule.value) AS failed_rows
FROM (
    SELECT ingest_date, unnest(map_entries(MAP {
        'blank_id': regexp_full_match(id, ' *'),
        'no_symbol': symbol IS NULL OR symbol = '',
        'bad_price': price IS NULL OR price <= 0 OR isinf(price),
        'negative_amount': market_cap < 0 OR total_volume < 0,
        'range_inverted': high < low,
        'price_outside_range': price > high OR price < low
    })) AS rule
    FROM (
        SELECT *,
               nullif(current_price, 'NaN') AS price,
               nullif(high_24h, 'NaN') AS high,
               nullif(low_24h, 'NaN') AS low
        FROM silver_quotes
    )
)
GROUP BY ALL
