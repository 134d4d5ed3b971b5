-- The Silver rows that are filed under a real date, with it as `day`.
SELECT *, try_cast(ingest_date AS DATE) AS day
FROM silver_quotes
WHERE regexp_full_match(ingest_date, '\d{4}-\d\d-\d\d') AND day IS NOT NULL
