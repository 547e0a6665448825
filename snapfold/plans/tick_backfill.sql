-- Usable local tick lines of every local file.
WITH clean AS (SELECT * FROM @clean_tick_rows)
SELECT file_name, line_no, datetime, value FROM clean
WHERE store = 'local' AND datetime IS NOT NULL AND value IS NOT NULL
