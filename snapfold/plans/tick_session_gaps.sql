-- Session minutes with and without a tick per symbol and trade date.
WITH ticks AS (SELECT * FROM @quote_pages_to_ticks)
SELECT symbol, datetime::DATE AS trade_date,
       count(DISTINCT date_trunc('minute', datetime)) FILTER (
           WHERE date_trunc('minute', datetime) BETWEEN datetime::DATE + INTERVAL '09:15:00'
                                                    AND datetime::DATE + INTERVAL '15:30:00')::INTEGER AS covered,
       (376 - count(DISTINCT date_trunc('minute', datetime)) FILTER (
           WHERE date_trunc('minute', datetime) BETWEEN datetime::DATE + INTERVAL '09:15:00'
                                                    AND datetime::DATE + INTERVAL '15:30:00'))::INTEGER AS missing
FROM ticks
GROUP BY ALL
