-- uses: members, daily_closes
SELECT watchlist_id, quote_date,
       count(*) AS coin_count,
       avg(growth) AS mean_growth,
       first(id ORDER BY growth DESC, id) AS best_id,
       first(id ORDER BY growth, id) AS worst_id
FROM members JOIN daily_closes USING (id, vs_currency)
WHERE growth IS NOT NULL
GROUP BY ALL
