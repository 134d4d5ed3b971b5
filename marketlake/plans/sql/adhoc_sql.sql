-- The statement that runs when none is given.
-- uses: newest_quotes
SELECT id, symbol, current_price AS latest_price, highest_price,
       current_price / nullif(highest_price, 0) AS share_of_high, record_count
FROM newest_quotes
JOIN (
    SELECT id, max(current_price) AS highest_price, count(*) AS record_count
    FROM silver_quotes
    WHERE symbol IS NOT NULL AND ingest_date <> ''
    GROUP BY id
) USING (id)
