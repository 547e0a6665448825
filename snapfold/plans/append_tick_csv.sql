-- Daily tick CSV rows.
WITH ticks AS (SELECT * FROM @quote_pages_to_ticks)
SELECT datetime::DATE AS trade_date, strftime(datetime, '%Y-%m-%d %H:%M:%S') AS datetime, value FROM ticks
