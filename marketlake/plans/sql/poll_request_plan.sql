-- uses: members
SELECT vs_currency, (place + 249) // 250 AS request_number,
       string_agg(id, ',' ORDER BY id) AS requested_ids,
       count(*) AS coin_count,
       sum(entries)::BIGINT AS entries_served
FROM (
    SELECT vs_currency, id, count(*) AS entries,
           row_number() OVER (PARTITION BY vs_currency ORDER BY md5(id), id) AS place
    FROM members
    GROUP BY vs_currency, id
)
GROUP BY vs_currency, request_number
