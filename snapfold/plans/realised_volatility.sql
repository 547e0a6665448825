-- Square root of the summed squared log returns between five-minute marks.
WITH ticks AS (
    SELECT symbol, datetime::DATE AS trade_date, datetime, page_id, value FROM @quote_pages_to_ticks WHERE value > 0
), days AS (
    SELECT DISTINCT symbol, trade_date FROM ticks
), marks AS (
    SELECT symbol, trade_date,
           unnest(generate_series(trade_date + INTERVAL '09:15:00', trade_date + INTERVAL '15:30:00', INTERVAL 5 MINUTE)) AS mark
    FROM days
), prices AS (
    SELECT m.symbol, m.trade_date, m.mark, arg_max(t.value, (t.datetime, t.page_id)) AS price
    FROM marks m JOIN ticks t
      ON t.symbol IS NOT DISTINCT FROM m.symbol AND t.trade_date = m.trade_date AND t.datetime <= m.mark
    GROUP BY ALL
), returns AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol, trade_date ORDER BY mark)) AS r FROM prices
)
SELECT symbol, trade_date, count(*)::INTEGER AS marks, sqrt(sum(r * r)) AS volatility
FROM returns GROUP BY symbol, trade_date HAVING count(*) >= 2
