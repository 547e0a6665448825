-- Rows reported per snapshot file (winning capture) and per local tick file (usable lines).
WITH clean AS (SELECT * FROM @clean_tick_rows), accepted AS (
    SELECT file_name, max(captured_at) AS captured_at FROM video_snapshots
    WHERE hour(captured_at) = 23 AND minute(captured_at) <= 5 GROUP BY file_name
), snaps AS (
    SELECT f.file_name, count(a.file_name) AS rows
    FROM (SELECT file_name, captured_at FROM video_snapshots) f
    LEFT JOIN accepted a ON a.file_name = f.file_name AND a.captured_at = f.captured_at
    GROUP BY f.file_name
)
SELECT 'snapshot' AS kind, file_name, rows FROM snaps
UNION ALL
SELECT 'tick', file_name, count(*) FILTER (WHERE datetime IS NOT NULL AND value IS NOT NULL)
FROM clean WHERE store = 'local' GROUP BY file_name
