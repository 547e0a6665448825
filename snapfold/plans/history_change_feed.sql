-- Rows that differ between the history without the latest-landed date and the whole one.
WITH winning AS (
    SELECT file_name, max(captured_at) AS captured_at FROM video_snapshots
    WHERE hour(captured_at) = 23 AND minute(captured_at) <= 5 GROUP BY file_name
), delays AS (
    SELECT v.file_name, max(v.landed_at) - v.captured_at AS delay
    FROM video_snapshots v JOIN winning USING (file_name, captured_at)
    WHERE try_strptime(regexp_extract(v.file_name, '([^_.]*)\.[^_]*$', 1), '%Y-%m-%d') IS NOT NULL
    GROUP BY v.file_name, v.captured_at
), late AS (
    SELECT file_name FROM delays ORDER BY delay DESC, file_name LIMIT 1
), whole AS (
    SELECT * FROM @cumulative_backfill
), without AS (
    WITH video_snapshots AS (
        SELECT * FROM main.video_snapshots WHERE file_name <> (SELECT file_name FROM late)
    )
    SELECT * FROM @cumulative_backfill
), paired AS (
    SELECT w AS new, o AS old, o.run_date IS NULL AS only_new, w.run_date IS NULL AS only_old FROM whole w FULL JOIN without o
    ON w.run_date = o.run_date AND w.title IS NOT DISTINCT FROM o.title AND w.extraction_date IS NOT DISTINCT FROM o.extraction_date
)
SELECT CASE WHEN only_new THEN 'added' WHEN only_old THEN 'removed' ELSE 'changed' END AS change,
    unnest(CASE WHEN only_old THEN old ELSE new END)
FROM paired WHERE new IS DISTINCT FROM old
