-- Clean ticks of pages passing every calendar, status, parse and staleness gate.
WITH ticks AS (SELECT * FROM @quote_pages_to_ticks)
SELECT page_id, symbol, datetime, value FROM ticks
