-- uses: envelopes, last_runs
SELECT ingest_date, ingest_hour,
       CASE WHEN count(last_run) = 0 THEN 'no_run'
            WHEN bool_and(missed) THEN 'skipped'
            ELSE 'late_files' END AS reason,
       count(*) FILTER (missed) AS missed_files,
       max(landed) FILTER (missed) AS last_landed_at,
       coalesce(sum(len(ids)) FILTER (NOT missed), 0)::BIGINT AS rows_before,
       coalesce(sum(len(ids)), 0)::BIGINT AS rows_after
FROM (
    SELECT *, coalesce(landed > last_run, true) AS missed
    FROM envelopes LEFT JOIN last_runs USING (ingest_date, ingest_hour)
)
GROUP BY ingest_date, ingest_hour
HAVING bool_or(missed)
