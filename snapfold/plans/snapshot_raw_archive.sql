-- Every row of each file's winning in-window capture, with the file's date.
WITH accepted AS (
    SELECT file_name, max(captured_at) AS captured_at
    FROM video_snapshots
    WHERE hour(captured_at) = 23 AND minute(captured_at) <= 5
    GROUP BY file_name
)
SELECT try_strptime(split_part(list_last(string_split(v.file_name, '_')), '.', 1), '%Y-%m-%d')::DATE AS archive_date,
       v.title, v.publish_date, v.duration, v.tags, v.category, v.view_count, v.like_count
FROM video_snapshots v JOIN accepted a USING (file_name, captured_at)
