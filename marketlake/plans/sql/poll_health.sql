-- uses: responses
SELECT watchlist_id, date_trunc('hour', fetched) AS hour_start,
       count(*) AS polls,
       count(items) FILTER (succeeded) AS good,
       count(*) FILTER (succeeded AND items IS NULL) AS unusable,
       count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (NOT succeeded AND http_status IS DISTINCT FROM 429) AS failed,
       coalesce(sum(items) FILTER (succeeded), 0)::BIGINT AS items,
       count(DISTINCT minute(fetched) // 5) FILTER (succeeded AND items IS NOT NULL)::INT
           AS slots_covered
FROM responses
GROUP BY watchlist_id, hour_start
