-- Periods of equal title, duration and category per video.
WITH winners AS (
    SELECT file_name, max(captured_at) AS captured_at FROM video_id_snapshots
    WHERE hour(captured_at) = 23 AND minute(captured_at) <= 5 GROUP BY file_name
), dated AS (
    SELECT v.*, try_strptime(regexp_extract(v.file_name, '([^_.]*)\.[^_]*$', 1), '%Y-%m-%d')::DATE AS day
    FROM video_id_snapshots v JOIN winners USING (file_name, captured_at)
), kept AS (
    SELECT * FROM dated WHERE video_id IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY video_id, day
        ORDER BY view_count DESC NULLS LAST, like_count DESC NULLS LAST, title DESC NULLS LAST,
                 duration DESC NULLS LAST, category DESC NULLS LAST, publish_date DESC NULLS LAST) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY day) AS i FROM kept
), starts AS (
    SELECT a.* FROM numbered a LEFT JOIN numbered b ON b.video_id = a.video_id AND b.i = a.i - 1
    WHERE b.video_id IS NULL OR a.title IS DISTINCT FROM b.title
       OR a.duration IS DISTINCT FROM b.duration OR a.category IS DISTINCT FROM b.category
)
SELECT video_id, day AS valid_from, lead(day) OVER (PARTITION BY video_id ORDER BY day) AS valid_to,
       title, duration, category
FROM starts
