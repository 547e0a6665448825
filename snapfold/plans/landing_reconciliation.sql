-- Reported, landed and loaded rows of every snapshot capture and local tick file.
WITH landed AS (
    SELECT file_name, captured_at, count(*) AS landed_rows FROM video_snapshots GROUP BY ALL
    UNION ALL
    SELECT file_name, NULL::TIMESTAMP, count(*) FROM tick_lines WHERE store = 'local' GROUP BY file_name
), loaded AS (
    SELECT file_name, captured_at, count(*) AS loaded_rows
    FROM video_snapshots JOIN (
        SELECT file_name, max(captured_at) AS captured_at FROM video_snapshots
        WHERE hour(captured_at) = 23 AND minute(captured_at) <= 5 GROUP BY file_name
    ) USING (file_name, captured_at)
    GROUP BY ALL
    UNION ALL
    SELECT file_name, NULL::TIMESTAMP, count(*) FROM @tick_backfill GROUP BY file_name
), reported AS (
    SELECT file_name, captured_at,
           CASE WHEN count(*) = count(rows_written) THEN sum(rows_written)::BIGINT END AS expected_rows
    FROM landing_manifest GROUP BY ALL
), files AS (
    SELECT file_name, captured_at FROM landed UNION SELECT file_name, captured_at FROM reported
)
SELECT f.file_name, f.captured_at, r.expected_rows,
       coalesce(l.landed_rows, 0) AS landed_rows,
       coalesce(o.loaded_rows, 0) AS loaded_rows,
       CASE WHEN r.file_name IS NULL THEN 'unlisted'
            WHEN r.expected_rows = 0 AND l.landed_rows IS NULL THEN 'empty'
            WHEN l.landed_rows IS NULL THEN 'missing'
            WHEN r.expected_rows IS DISTINCT FROM l.landed_rows THEN 'mismatch'
            ELSE 'complete' END AS status
FROM files f
LEFT JOIN reported r ON r.file_name = f.file_name AND r.captured_at IS NOT DISTINCT FROM f.captured_at
LEFT JOIN landed l ON l.file_name = f.file_name AND l.captured_at IS NOT DISTINCT FROM f.captured_at
LEFT JOIN loaded o ON o.file_name = f.file_name AND o.captured_at IS NOT DISTINCT FROM f.captured_at
