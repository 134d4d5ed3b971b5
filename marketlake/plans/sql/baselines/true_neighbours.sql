-- The pairs that approx_similar_coins looks for.
-- uses: pair_correlations
SELECT id_a AS id, vs_currency, id_b AS other_id, correlation
FROM pair_correlations
WHERE shared_hours >= 72 AND correlation >= 0.5
QUALIFY row_number() OVER (PARTITION BY id, vs_currency ORDER BY correlation DESC, id_b) <= 5
