-- Archive lines plus the local lines not already archived (copies counted).
WITH archived AS (
    SELECT file_name, datetime, value, count(*) AS n FROM tick_lines WHERE store = 'archive' GROUP BY ALL
), local AS (
    SELECT file_name, datetime, value,
           row_number() OVER (PARTITION BY file_name, datetime, value ORDER BY line_no) AS copy
    FROM tick_lines WHERE store = 'local'
)
SELECT file_name, datetime, value FROM tick_lines WHERE store = 'archive'
UNION ALL
SELECT l.file_name, l.datetime, l.value FROM local l
LEFT JOIN archived a ON a.file_name IS NOT DISTINCT FROM l.file_name
                    AND a.datetime IS NOT DISTINCT FROM l.datetime
                    AND a.value IS NOT DISTINCT FROM l.value
WHERE l.copy > coalesce(a.n, 0)
