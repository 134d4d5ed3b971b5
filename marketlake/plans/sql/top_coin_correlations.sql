-- uses: hourly_closes, pair_correlations
WITH largest AS (
    SELECT vs_currency, id
    FROM hourly_closes
    WHERE cap IS NOT NULL
    GROUP BY vs_currency, id
    QUALIFY row_number() OVER (PARTITION BY vs_currency ORDER BY max(cap) DESC, id) <= 100
)
SELECT *
FROM pair_correlations
SEMI JOIN largest AS a (vs_currency, id_a) USING (vs_currency, id_a)
SEMI JOIN largest AS b (vs_currency, id_b) USING (vs_currency, id_b)
WHERE id_a < id_b AND shared_hours >= 24
