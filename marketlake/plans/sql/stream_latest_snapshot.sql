-- uses: newest_quotes
SELECT * FROM newest_quotes
