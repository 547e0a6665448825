-- Moves of closing prices until the next three expiries, with those that had ended before each day.
WITH closes AS (
    SELECT t.symbol, CAST(t.datetime AS DATE) AS trade_date, arg_max(t.value, (t.datetime, t.page_id)) AS close
    FROM @quote_pages_to_ticks t JOIN quote_pages q USING (page_id)
    WHERE t.value > 0 AND CAST(t.datetime AS DATE) = CAST(q.fetched_at AS DATE)
    GROUP BY ALL
), planned AS (
    SELECT *, CAST(trade_date + CAST((11 - isodow(trade_date)) % 7 + 7 * (n - 1) AS INTEGER) AS DATE) AS expiry_date
    FROM closes, (SELECT unnest([1, 2, 3]) AS n)
), moved AS (
    SELECT p.symbol, p.trade_date, p.n, p.expiry_date, p.expiry_date - p.trade_date AS days, p.close,
        CASE WHEN p.expiry_date <= (SELECT max(trade_date) FROM closes l WHERE l.symbol IS NOT DISTINCT FROM p.symbol)
            THEN ln((SELECT arg_max(close, trade_date) FROM closes c
                     WHERE c.symbol IS NOT DISTINCT FROM p.symbol AND c.trade_date <= p.expiry_date) / p.close) END AS move
    FROM planned p
)
SELECT m.*, count(e.days) AS past, sqrt(avg(e.move * e.move)) AS usual_move
FROM moved m
LEFT JOIN moved e ON e.symbol IS NOT DISTINCT FROM m.symbol AND e.days = m.days AND e.expiry_date < m.trade_date
GROUP BY ALL
