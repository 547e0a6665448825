-- Ticks with a time and a non-zero value.
WITH ticks AS (SELECT * FROM @quote_pages_to_ticks)
SELECT page_id, datetime, value FROM ticks WHERE datetime IS NOT NULL AND value <> 0
