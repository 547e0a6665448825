-- Uploads playlist id of each run's channel response.
WITH chan AS (
    SELECT min(page_id) AS page_id, run_id, any_value(channel_id) AS channel_id,
           json_transform(payload, '{"items":[{"contentDetails":{"relatedPlaylists":{"uploads":"VARCHAR"}}}]}') AS j
    FROM api_pages
    WHERE endpoint = 'channels' AND payload IS NOT NULL AND json_valid(payload)
    GROUP BY run_id, payload
)
SELECT run_id, arg_min(channel_id, page_id) AS channel_id,
       arg_min(j.items[1].contentDetails.relatedPlaylists.uploads, page_id) AS uploads_playlist
FROM chan GROUP BY run_id
