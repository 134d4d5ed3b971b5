WITH RECURSIVE holdings AS (
    SELECT DISTINCT id,
           translate(symbol, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS ticker
    FROM (SELECT id, symbol FROM silver_quotes UNION SELECT id, symbol FROM market_listings)
    WHERE id <> '' AND symbol <> ''
), bridges AS (
    SELECT DISTINCT a.ticker, b.ticker AS other FROM holdings AS a JOIN holdings AS b USING (id)
), reached AS (
    SELECT * FROM bridges
    UNION
    SELECT reached.ticker, bridges.other FROM reached JOIN bridges ON bridges.ticker = reached.other
)
SELECT id, min(id) OVER family AS family_id, count(*) OVER family AS family_size, symbol_count
FROM (
    SELECT id, min(other) AS first_ticker, count(DISTINCT ticker) AS symbol_count
    FROM holdings JOIN reached USING (ticker)
    GROUP BY id
)
WINDOW family AS (PARTITION BY first_ticker)
