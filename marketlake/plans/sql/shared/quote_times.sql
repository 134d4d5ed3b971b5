-- The rows of Silver and of Bronze with their times.
-- uses: row_times
SELECT * EXCLUDE (swept) FROM row_times WHERE swept IS NULL
