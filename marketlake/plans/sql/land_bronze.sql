-- uses: receipts
SELECT response_id,
       'ok' AS status,
       replace(strftime(fetched, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00'
           AS ingest_ts_utc,
       ingest_date,
       ingest_hour,
       object_key,
       len(string_split(requested_ids, ','))::INT AS coins_requested,
       items AS items_returned
FROM receipts
