-- Staging values in the history table's types.
WITH accepted AS (
    SELECT file_name, max(captured_at) AS captured_at
    FROM video_snapshots
    WHERE hour(captured_at) = 23 AND minute(captured_at) <= 5
    GROUP BY file_name
)
SELECT v.title,
       try_strptime(substr(v.publish_date, 1, 10), '%Y-%m-%d')::DATE AS publish_day,
       round_even(v.duration, 0)::BIGINT AS duration_whole,
       v.view_count,
       v.like_count,
       try_strptime(split_part(list_last(string_split(v.file_name, '_')), '.', 1), '%Y-%m-%d')::DATE AS extraction_date
FROM video_snapshots v JOIN accepted a USING (file_name, captured_at)
