-- uses: envelopes
WITH objects AS (
    SELECT object_key, landed, unnest(elements) AS quote,
           generate_subscripts(elements, 1) AS position
    FROM envelopes
), sightings AS (
    SELECT object_key, landed, position, field.key AS field_name,
           arg_max(field.type, field.id) AS kind
    FROM objects, json_each(quote) AS field
    WHERE json_type(quote) = 'OBJECT'
    GROUP BY ALL
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS element_count,
       count(DISTINCT object_key) AS file_count,
       min(landed) AS first_seen,
       max(landed) AS last_seen
FROM sightings
GROUP BY ALL
