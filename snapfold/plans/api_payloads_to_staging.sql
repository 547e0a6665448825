-- Staging rows of accepted capture runs, dated by the run's first fetch.
WITH videos AS (
    SELECT run_id, page_id, page_token,
           json_transform(payload, '{"items":[{"id":"VARCHAR","snippet":{"title":"VARCHAR","publishedAt":"VARCHAR","tags":["VARCHAR"],"categoryId":"VARCHAR"},"contentDetails":{"duration":"VARCHAR"},"statistics":{"viewCount":"VARCHAR","likeCount":"VARCHAR"}}]}') AS j
    FROM (SELECT min(page_id) AS page_id, run_id, page_token, payload FROM api_pages
          WHERE endpoint = 'videos' AND payload IS NOT NULL AND json_valid(payload)
          GROUP BY run_id, page_token, payload)
), items AS (
    SELECT run_id, page_id, page_token, i AS item_pos, j.items[i] AS it
    FROM (SELECT *, unnest(generate_series(1, len(j.items))) AS i FROM videos)
), records AS (
    SELECT run_id, page_id, page_token, item_pos,
           it.id AS video_id, it.snippet.title AS title, it.snippet.publishedAt AS publish_date,
           it.contentDetails.duration AS duration_text,
           CASE WHEN regexp_full_match(it.contentDetails.duration, 'P(\d+W)?(\d+D)?(T(\d+H)?(\d+M)?(\d+(\.\d+)?S)?)?')
                 AND it.contentDetails.duration <> 'P' AND NOT ends_with(it.contentDetails.duration, 'T')
                THEN 604800 * coalesce(try_cast(nullif(regexp_extract(it.contentDetails.duration, '(\d+)W', 1), '') AS DOUBLE), 0)
                   + 86400 * coalesce(try_cast(nullif(regexp_extract(it.contentDetails.duration, '(\d+)D', 1), '') AS DOUBLE), 0)
                   + 3600 * coalesce(try_cast(nullif(regexp_extract(it.contentDetails.duration, '(\d+)H', 1), '') AS DOUBLE), 0)
                   + 60 * coalesce(try_cast(nullif(regexp_extract(it.contentDetails.duration, 'T.*?(\d+)M', 1), '') AS DOUBLE), 0)
                   + coalesce(try_cast(nullif(regexp_extract(it.contentDetails.duration, '(\d+(\.\d+)?)S', 1), '') AS DOUBLE), 0)
           END AS duration_seconds,
           coalesce(it.snippet.tags, []) AS tags,
           it.snippet.categoryId AS category,
           CASE WHEN it.statistics.viewCount IS NULL THEN 0 ELSE try_cast(it.statistics.viewCount AS BIGINT) END AS view_count,
           CASE WHEN it.statistics.likeCount IS NULL THEN 0 ELSE try_cast(it.statistics.likeCount AS BIGINT) END AS like_count
    FROM items
), playlists AS (
    SELECT run_id, page_token,
           json_transform(payload, '{"nextPageToken":"VARCHAR","items":[{"snippet":{"resourceId":{"videoId":"VARCHAR"}}}]}') AS j
    FROM (SELECT DISTINCT run_id, page_token, payload FROM api_pages
          WHERE endpoint = 'playlistItems' AND payload IS NOT NULL AND json_valid(payload))
), listed AS (
    SELECT run_id, page_token, (i - 1)::INTEGER AS position, j.items[i].snippet.resourceId.videoId AS video_id,
           j.nextPageToken IS NULL AS last_page
    FROM (SELECT *, unnest(generate_series(1, len(j.items))) AS i FROM playlists)
), details AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, video_id ORDER BY page_id, item_pos) AS rn
        FROM records WHERE video_id IS NOT NULL
    ) WHERE rn = 1
), runs AS (
    SELECT run_id, min(fetched_at) AS started_at FROM api_pages GROUP BY run_id
    HAVING hour(min(fetched_at)) = 23 AND minute(min(fetched_at)) <= 5
)
SELECT d.title, d.publish_date, d.duration_seconds AS duration_in_seconds, d.view_count, d.like_count,
       r.started_at::DATE AS extraction_date
FROM listed l
JOIN details d ON d.run_id = l.run_id AND d.video_id = l.video_id
JOIN runs r ON r.run_id = l.run_id
