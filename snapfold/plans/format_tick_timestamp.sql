-- Whole-second renderings of tick times.
WITH ticks AS (SELECT * FROM @quote_pages_to_ticks)
SELECT page_id, strftime(datetime, '%Y-%m-%d %H:%M:%S') AS tick_text, date_trunc('second', datetime) AS tick_second,
       datetime::DATE AS trade_date
FROM ticks
