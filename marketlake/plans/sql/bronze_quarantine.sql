-- uses: envelopes
SELECT object_key, ingest_date, ingest_hour,
       CASE WHEN regexp_full_match(content, '[ \t\r\n]*') THEN 'empty'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN elements IS NULL THEN 'no_array'
            WHEN len(ids) = 0 THEN 'no_quotes'
            ELSE 'ok' END AS verdict,
       len(elements) AS element_count,
       len(ids) AS quote_count
FROM envelopes
