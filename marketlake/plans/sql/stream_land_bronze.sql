-- uses: responses
SELECT ingest_date, ingest_hour,
       count(*) AS envelope_count,
       count(*) - count(items) AS non_array_count,
       coalesce(sum(items), 0)::BIGINT AS item_total,
       min(fetched) AS first_time,
       max(fetched) AS last_time
FROM responses
WHERE lands
GROUP BY ALL
