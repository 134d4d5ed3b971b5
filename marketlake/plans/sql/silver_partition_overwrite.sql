-- uses: reloaded_quotes
SELECT * FROM reloaded_quotes
