-- uses: quote_times
SELECT ingest_date, ingest_hour,
       count(stated_time) AS parsed_rows,
       count(filed_time) FILTER (stated_time IS NULL) AS fallback_rows,
       count(*) FILTER (quote_time IS NULL) AS timeless_rows,
       count(*) FILTER (date_trunc('hour', stated_time) <> filed_time) AS misfiled_rows,
       min(stated_time) AS first_time,
       max(stated_time) AS last_time
FROM quote_times
WHERE landed IS NULL
GROUP BY ALL
