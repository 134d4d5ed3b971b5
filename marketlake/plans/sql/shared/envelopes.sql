-- Each Bronze file with its JSON document, the elements of its data array and their ids.
SELECT *, [element ->> 'id' FOR element IN elements IF (element ->> 'id') IS NOT NULL] AS ids
FROM (
    SELECT *,
           CASE WHEN json_type(document, '$.data') = 'ARRAY'
                THEN json_extract(document, '$.data[*]') END AS elements
    FROM (
        SELECT *,
               make_timestamp(epoch_us(landed_at)) AS landed,
               CASE WHEN json_valid(content) THEN content END AS document
        FROM bronze_files
    )
)
