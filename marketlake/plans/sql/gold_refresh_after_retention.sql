-- uses: dated_quotes, ranked_quotes
WITH kept AS (
    SELECT ingest_date,
           count(*) AS silver_rows,
           count(DISTINCT (id, symbol, try_cast(ingest_hour AS INT)))
               FILTER (symbol IS NOT NULL AND regexp_full_match(ingest_hour, '[+-]?\d+'))
               AS hourly_rows,
           count(DISTINCT (id, symbol)) FILTER (symbol IS NOT NULL) AS daily_rows
    FROM dated_quotes
    WHERE day >= (SELECT max(day) - 6 FROM dated_quotes)
    GROUP BY ingest_date
), newest AS (
    SELECT id, arg_min(ingest_date, age) AS ingest_date
    FROM ranked_quotes SEMI JOIN kept USING (ingest_date)
    WHERE landed IS NULL
    GROUP BY id
)
SELECT kept.*, count(id) AS snapshot_rows
FROM kept LEFT JOIN newest USING (ingest_date)
GROUP BY ALL
