-- Each coin's newest Silver row.
-- uses: ranked_quotes
SELECT * EXCLUDE (landed, quote_time, age)
FROM ranked_quotes
WHERE landed IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY age) = 1
