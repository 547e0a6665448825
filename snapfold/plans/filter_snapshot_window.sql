-- Each capture, its row count and whether it started in the 23:00-23:05 window.
SELECT file_name, captured_at, count(*) AS rows,
       coalesce(hour(captured_at) = 23 AND minute(captured_at) <= 5, false) AS accepted
FROM video_snapshots
GROUP BY file_name, captured_at
