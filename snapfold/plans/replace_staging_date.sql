-- Staging rows: every row of each file's latest capture started 23:00:00-23:05:59.
WITH accepted AS (
    SELECT file_name, max(captured_at) AS captured_at
    FROM video_snapshots
    WHERE hour(captured_at) = 23 AND minute(captured_at) <= 5
    GROUP BY file_name
)
SELECT v.title,
       v.publish_date,
       v.duration AS duration_in_seconds,
       v.view_count,
       v.like_count,
       CASE WHEN regexp_full_match(split_part(list_last(string_split(v.file_name, '_')), '.', 1), '\d{4}-\d{2}-\d{2}')
            THEN try_strptime(split_part(list_last(string_split(v.file_name, '_')), '.', 1), '%Y-%m-%d')::DATE
       END AS extraction_date
FROM video_snapshots v
JOIN accepted a USING (file_name, captured_at)
