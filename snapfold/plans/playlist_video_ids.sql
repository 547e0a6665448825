-- Listed video ids per run, page and position.
WITH playlists AS (
    SELECT run_id, page_token,
           json_transform(payload, '{"nextPageToken":"VARCHAR","items":[{"snippet":{"resourceId":{"videoId":"VARCHAR"}}}]}') AS j
    FROM (SELECT DISTINCT run_id, page_token, payload FROM api_pages
          WHERE endpoint = 'playlistItems' AND payload IS NOT NULL AND json_valid(payload))
), listed AS (
    SELECT run_id, page_token, (i - 1)::INTEGER AS position, j.items[i].snippet.resourceId.videoId AS video_id,
           j.nextPageToken IS NULL AS last_page
    FROM (SELECT *, unnest(generate_series(1, len(j.items))) AS i FROM playlists)
)
SELECT run_id, page_token, position, video_id, last_page FROM listed
