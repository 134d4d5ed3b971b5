-- By brute force, the correlation of every two series of a currency, in both directions.
-- uses: hourly_returns
SELECT vs_currency, a.id AS id_a, b.id AS id_b,
       count(*) AS shared_hours,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM hourly_returns AS a
JOIN hourly_returns AS b USING (vs_currency, hour_start)
WHERE a.id <> b.id
GROUP BY vs_currency, a.id, b.id
