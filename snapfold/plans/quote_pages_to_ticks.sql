-- Clean ticks of pages passing every calendar, status, parse and staleness gate.
WITH holidays AS (SELECT DISTINCT holiday_date FROM market_holidays WHERE holiday_date IS NOT NULL), fields AS (
    SELECT page_id, url, fetched_at, status_code,
           CASE WHEN html IS NOT NULL AND regexp_matches(html, '<div[^>]*\sclass="px-val lg"[^>]*>') THEN regexp_extract(html, '<div[^>]*\sclass="px-val lg"[^>]*>(.*?)</div>', 1) END AS price_text,
           CASE WHEN html IS NOT NULL AND regexp_matches(html, '<div[^>]*\sclass="px-time"[^>]*>') THEN regexp_extract(html, '<div[^>]*\sclass="px-time"[^>]*>(.*?)</div>', 1) END AS time_text
    FROM quote_pages
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(replace(price_text, ',', ''), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                 AND isfinite(try_cast(replace(price_text, ',', '') AS DOUBLE))
                THEN try_cast(replace(price_text, ',', '') AS DOUBLE) END AS value,
           try_strptime(
               regexp_replace(split_part(split_part(time_text, ' · ', 1), ' GMT', 1), '[ \t\r\n\f\x{00A0}\x{202F}]+', ' ', 'g')
               || ' ' || year(fetched_at)::VARCHAR,
               '%b %d, %I:%M:%S %p %Y') AS quote_time
    FROM fields
), ticks AS (
    SELECT page_id,
           nullif(regexp_extract(url, '/quote/([^:]*)', 1), '') AS symbol,
           date_trunc('second', quote_time) AS datetime,
           value, fetched_at
    FROM parsed
    WHERE isodow(fetched_at) <= 5
      AND fetched_at::DATE NOT IN (SELECT holiday_date FROM holidays)
      AND fetched_at >= fetched_at::DATE + INTERVAL '09:15:00'
      AND fetched_at <= fetched_at::DATE + INTERVAL '15:30:00'
      AND status_code = 200
      AND value IS NOT NULL AND quote_time IS NOT NULL
      AND quote_time::DATE >= fetched_at::DATE
)
SELECT page_id, symbol, datetime, value FROM ticks
