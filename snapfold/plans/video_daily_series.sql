-- Views of every day between a video's first and last count, on straight lines between counts.
WITH counts AS (
    SELECT video_id, r.extraction_date AS day, r.view_count AS views
    FROM (SELECT video_id, unnest(video_stats) AS r FROM @video_id_history)
    WHERE r.view_count IS NOT NULL
), steps AS (
    SELECT video_id, day, views, lead(day) OVER w AS next_day, lead(views) OVER w AS next_views
    FROM counts WINDOW w AS (PARTITION BY video_id ORDER BY day)
), series AS (
    SELECT video_id, CAST(unnest(generate_series(day, coalesce(next_day - 1, day), INTERVAL 1 DAY)) AS DATE) AS d, *
    EXCLUDE (video_id) FROM steps
), filled AS (
    SELECT video_id, d AS day, d = series.day AS observed,
        CASE WHEN d = series.day THEN views ELSE views + (next_views - views) * (d - series.day) / (next_day - series.day) END AS views
    FROM series
)
SELECT video_id, day, observed, CAST(views AS DOUBLE) AS views,
    views - lag(views) OVER (PARTITION BY video_id ORDER BY day) AS view_gain
FROM filled
