-- Runs of more than five session minutes without a tick, per instrument and trading day.
WITH spans AS (
    SELECT nullif(regexp_extract(url, '/quote/([^:]*)', 1), '') AS symbol,
           min(fetched_at::DATE) AS lo, max(fetched_at::DATE) AS hi
    FROM quote_pages GROUP BY 1
), minutes AS (
    SELECT s.symbol, c.day AS trade_date, unnest(generate_series(c.session_open, c.session_close, INTERVAL 1 MINUTE)) AS minute
    FROM spans s JOIN @trading_calendar c ON c.day BETWEEN s.lo AND s.hi AND c.is_trading
), uncovered AS (
    SELECT m.*, m.minute - INTERVAL 1 MINUTE * row_number() OVER (PARTITION BY m.symbol, m.trade_date ORDER BY m.minute) AS gap
    FROM minutes m ANTI JOIN (SELECT DISTINCT symbol, date_trunc('minute', datetime) AS minute FROM @quote_pages_to_ticks) t
      ON t.symbol IS NOT DISTINCT FROM m.symbol AND t.minute = m.minute
)
SELECT symbol, trade_date, min(minute) AS gap_start, max(minute) AS gap_end, count(*)::INTEGER AS minutes
FROM uncovered GROUP BY symbol, trade_date, gap HAVING count(*) > 5
