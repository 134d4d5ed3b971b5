-- uses: pair_correlations
WITH RECURSIVE links AS (
    SELECT * FROM pair_correlations WHERE shared_hours >= 72 AND correlation >= 0.8
), reached (vs_currency, id, relative) AS (
    SELECT vs_currency, id_a, id_a FROM links
    UNION
    SELECT reached.vs_currency, id, id_b
    FROM reached JOIN links ON links.vs_currency = reached.vs_currency AND id_a = relative
)
SELECT id, vs_currency, link_count, min(relative) AS group_id, count(*) AS group_size
FROM reached
JOIN (
    SELECT id_a AS id, vs_currency, count(*) AS link_count FROM links GROUP BY ALL
) USING (id, vs_currency)
GROUP BY ALL
