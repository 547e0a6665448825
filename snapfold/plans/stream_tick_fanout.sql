-- Final contents of the three tick sinks.
WITH ticks AS (SELECT * FROM @quote_pages_to_ticks)
SELECT 'csv' AS sink, page_id, symbol, datetime, value FROM ticks
UNION ALL
SELECT 'archive', page_id, symbol, datetime, value FROM ticks
UNION ALL
SELECT 'warehouse', page_id, symbol, datetime, value FROM ticks WHERE value <> 0
