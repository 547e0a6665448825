-- Open, close, low, high and count per symbol and trade date.
WITH ticks AS (SELECT * FROM @quote_pages_to_ticks)
SELECT symbol, datetime::DATE AS trade_date, count(*) AS ticks,
       arg_min(value, (datetime, page_id)) AS open,
       arg_max(value, (datetime, page_id)) AS close,
       min(value) AS low, max(value) AS high
FROM ticks
GROUP BY ALL
