SELECT watchlist_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, http_status, vs_currency,
       strlen(body) AS body_bytes
FROM (SELECT DISTINCT * EXCLUDE (response_id) FROM api_responses)
