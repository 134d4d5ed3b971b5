-- uses: bronze_quotes
SELECT * EXCLUDE (landed) FROM bronze_quotes
