-- Each video's records by id, with its latest title and first known attributes.
WITH winners AS (
    SELECT file_name, max(captured_at) AS captured_at FROM video_id_snapshots
    WHERE hour(captured_at) = 23 AND minute(captured_at) <= 5 GROUP BY file_name
), dated AS (
    SELECT v.*, try_strptime(regexp_extract(v.file_name, '([^_.]*)\.[^_]*$', 1), '%Y-%m-%d')::DATE AS extraction_date
    FROM video_id_snapshots v JOIN winners USING (file_name, captured_at)
), kept AS (
    SELECT * FROM dated WHERE video_id IS NOT NULL AND extraction_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY video_id, extraction_date
        ORDER BY view_count DESC NULLS LAST, like_count DESC NULLS LAST, title DESC NULLS LAST,
                 duration DESC NULLS LAST, category DESC NULLS LAST, publish_date DESC NULLS LAST) = 1
)
SELECT video_id,
       arg_max(title, extraction_date) FILTER (WHERE title IS NOT NULL) AS title,
       count(DISTINCT title) AS titles,
       arg_min(try_strptime(publish_date[:10], '%Y-%m-%d')::DATE, extraction_date)
           FILTER (WHERE try_strptime(publish_date[:10], '%Y-%m-%d') IS NOT NULL) AS publish_date,
       arg_min(round_even(duration, 0)::BIGINT, extraction_date) FILTER (WHERE duration IS NOT NULL) AS duration_in_seconds,
       min(extraction_date) AS first_seen,
       max(extraction_date) AS last_seen,
       max(extraction_date) = (SELECT max(extraction_date) FROM dated) AS live,
       list({'extraction_date': extraction_date, 'view_count': view_count, 'like_count': like_count}
            ORDER BY extraction_date) AS video_stats
FROM kept GROUP BY video_id
