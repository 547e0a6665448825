-- Videos of each run in the capture window, and those an incomplete run lacks from the last complete one.
WITH valid AS (
    SELECT * FROM api_pages WHERE payload IS NOT NULL AND json_valid(payload)
), runs AS (
    SELECT run_id, min(fetched_at) AS started_at, arg_min(channel_id, page_id) AS channel_id
    FROM api_pages GROUP BY run_id
    HAVING hour(min(fetched_at)) = 23 AND minute(min(fetched_at)) <= 5
), checked AS (
    SELECT r.*, c.complete FROM runs r JOIN @capture_run_check c USING (run_id)
), sources AS (
    SELECT run_id, complete, last_value(CASE WHEN complete THEN run_id END IGNORE NULLS) OVER (
        PARTITION BY channel_id ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS source_run
    FROM checked
), listed AS (
    SELECT DISTINCT run_id, item ->> '$.snippet.resourceId.videoId' AS video_id
    FROM (SELECT run_id, unnest(json_extract(payload, '$.items[*]')) AS item FROM valid WHERE endpoint = 'playlistItems')
), details AS (
    SELECT run_id, page_id, fetched_at, unnest(json_extract(payload, '$.items[*]')) AS item,
        generate_subscripts(json_extract(payload, '$.items[*]'), 1) AS place
    FROM valid WHERE endpoint = 'videos'
), found AS (
    SELECT run_id, item ->> '$.id' AS video_id, item FROM details
    QUALIFY row_number() OVER (PARTITION BY run_id, video_id ORDER BY fetched_at DESC, page_id DESC, place) = 1
), has AS (
    SELECT f.* FROM found f JOIN listed USING (run_id, video_id) JOIN runs USING (run_id)
), filled AS (
    SELECT run_id, video_id, run_id AS source_run, item FROM has
    UNION ALL
    SELECT s.run_id, h.video_id, s.source_run, h.item
    FROM sources s JOIN has h ON h.run_id = s.source_run
    WHERE NOT s.complete AND NOT EXISTS (SELECT 1 FROM has o WHERE o.run_id = s.run_id AND o.video_id = h.video_id)
)
SELECT f.run_id, f.video_id, f.source_run, f.item ->> '$.snippet.title' AS title, f.item ->> '$.snippet.publishedAt' AS publish_date,
    d.duration_in_seconds,
    coalesce(CAST(f.item ->> '$.statistics.viewCount' AS BIGINT), 0) AS view_count,
    coalesce(CAST(f.item ->> '$.statistics.likeCount' AS BIGINT), 0) AS like_count
FROM filled f
LEFT JOIN (SELECT duration, CAST(seconds AS DOUBLE) AS duration_in_seconds FROM @iso_duration_seconds) d
    ON d.duration = f.item ->> '$.contentDetails.duration'
