-- uses: daily_closes
SELECT vs_currency, quote_date, direction,
       row_number() OVER (
           PARTITION BY vs_currency, quote_date, direction ORDER BY abs(change_pct) DESC, id
       )::INT AS place,
       id, close_price, change_pct
FROM (
    SELECT *, (growth - 1) * 100 AS change_pct, if(growth > 1, 'gainer', 'loser') AS direction
    FROM daily_closes
    WHERE growth <> 1
)
QUALIFY place <= 10
