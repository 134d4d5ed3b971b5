-- uses: exchange_rates
SELECT * FROM exchange_rates
