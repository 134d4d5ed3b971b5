-- Each run of the hourly timer with the folder that it targets.
SELECT run_id, run_at,
       strftime(target, '%Y-%m-%d') AS ingest_date,
       strftime(target, '%H') AS ingest_hour
FROM (SELECT *, make_timestamp(epoch_us(run_at)) - INTERVAL 1 HOUR AS target FROM trigger_runs)
