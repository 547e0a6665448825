-- Quotes dated on or after their fetch date.
WITH fields AS (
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
SELECT page_id, quote_time FROM parsed
WHERE quote_time IS NOT NULL AND quote_time::DATE >= fetched_at::DATE
