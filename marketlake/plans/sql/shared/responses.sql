-- Each response with its UTC time, whether it lands in Bronze, and its number of items.
SELECT *,
       strftime(fetched, '%Y-%m-%d') AS ingest_date,
       strftime(fetched, '%H') AS ingest_hour,
       succeeded AND document IS NOT NULL AS lands,
       CASE WHEN json_type(document) = 'ARRAY' THEN json_array_length(document)::BIGINT END AS items
FROM (
    SELECT *,
           make_timestamp(epoch_us(fetched_at)) AS fetched,
           coalesce(http_status BETWEEN 200 AND 299, false) AS succeeded,
           CASE WHEN json_valid(body) THEN body END AS document
    FROM api_responses
)
