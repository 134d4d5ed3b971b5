-- uses: envelopes
SELECT ingest_date, requested_id,
       count(*) AS requested_polls,
       count(*) FILTER (NOT list_contains(ids, requested_id)) AS missing_polls
FROM (
    SELECT ingest_date, ids,
           unnest(list_distinct(string_split(document ->> 'requested_ids', ','))) AS requested_id
    FROM envelopes
    WHERE elements IS NOT NULL
)
WHERE requested_id <> ''
GROUP BY ingest_date, requested_id
HAVING missing_polls > 0
