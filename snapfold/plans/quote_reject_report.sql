-- Pages per trade date and the first gate each failed.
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
)
SELECT fetched_at::DATE AS trade_date,
       CASE WHEN isodow(fetched_at) > 5 THEN 'weekend'
            WHEN fetched_at::DATE IN (SELECT holiday_date FROM holidays) THEN 'holiday'
            WHEN fetched_at < fetched_at::DATE + INTERVAL '09:15:00' OR fetched_at > fetched_at::DATE + INTERVAL '15:30:00' THEN 'session'
            WHEN status_code <> 200 THEN 'status'
            WHEN price_text IS NULL OR time_text IS NULL THEN 'missing_element'
            WHEN value IS NULL THEN 'bad_price'
            WHEN quote_time IS NULL THEN 'bad_time'
            WHEN quote_time::DATE < fetched_at::DATE THEN 'stale'
            ELSE 'kept' END AS reason,
       count(*) AS pages
FROM parsed
GROUP BY ALL
