-- Business date, previous day and snapshot file key of each capture instant.
SELECT captured_at,
       captured_at::DATE AS business_date,
       (captured_at::DATE - INTERVAL 1 DAY)::DATE AS previous_date,
       'vid_data_' || strftime(captured_at::DATE, '%Y-%m-%d') || '.csv' AS file_key
FROM (SELECT DISTINCT captured_at FROM video_snapshots)
