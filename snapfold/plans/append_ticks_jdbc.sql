-- Rows a relational tick table receives.
WITH ticks AS (SELECT * FROM @quote_pages_to_ticks)
SELECT symbol, datetime, value FROM ticks WHERE datetime IS NOT NULL AND value <> 0
