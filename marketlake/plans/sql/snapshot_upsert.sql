-- uses: ranked_quotes
SELECT * EXCLUDE (landed, quote_time, age),
       CASE WHEN landed IS NULL THEN 'kept'
            WHEN bool_or(landed IS NULL) OVER (PARTITION BY id) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM ranked_quotes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY age, landed NULLS FIRST) = 1
