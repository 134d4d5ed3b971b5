-- uses: responses
SELECT watchlist_id,
       min(fetched) AS first_failure,
       max(fetched) AS last_failure,
       count(*) AS failure_count,
       count(*) FILTER (http_status = 429) AS rate_limited
FROM (
    SELECT *, count(*) FILTER (fetched > previous + INTERVAL 15 MINUTE)
                  OVER (PARTITION BY watchlist_id ORDER BY fetched) AS outage
    FROM (
        SELECT *, lag(fetched) OVER (PARTITION BY watchlist_id ORDER BY fetched) AS previous
        FROM responses
        WHERE NOT succeeded
    )
)
GROUP BY watchlist_id, outage
