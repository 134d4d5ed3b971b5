-- uses: timed_quotes
SELECT id, row_number() OVER history::INT AS version_number, symbol, name,
       quote_time AS valid_from, lead(quote_time) OVER history AS valid_to
FROM (
    SELECT *
    FROM (
        SELECT id, quote_time, symbol, name
        FROM timed_quotes
        WHERE symbol IS NOT NULL AND name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, quote_time ORDER BY symbol DESC, name DESC) = 1
    )
    QUALIFY [symbol, name] IS DISTINCT FROM
            lag([symbol, name]) OVER (PARTITION BY id ORDER BY quote_time)
)
WINDOW history AS (PARTITION BY id ORDER BY quote_time)
