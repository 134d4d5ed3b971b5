-- uses: members, timed_quotes
SELECT id, vs_currency, watchlist_count, last_time,
       CASE WHEN last_time IS NULL THEN 'never'
            WHEN last_time < (SELECT max(quote_time) - INTERVAL 1 HOUR FROM timed_quotes)
            THEN 'stale'
            ELSE 'fresh' END AS status
FROM (SELECT id, vs_currency, count(*) AS watchlist_count FROM members GROUP BY ALL)
LEFT JOIN (
    SELECT id, vs_currency, max(quote_time) AS last_time FROM timed_quotes GROUP BY ALL
) USING (id, vs_currency)
