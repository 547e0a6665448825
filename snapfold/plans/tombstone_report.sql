-- Tombstone rows with the length and last views of the history they close.
WITH history AS (SELECT * FROM @cumulative_backfill)
SELECT run_date, title,
       len(list_filter(video_stats, lambda s: s.extraction_date IS NOT NULL))::INTEGER AS history_days,
       list_last(list_filter(video_stats, lambda s: s.extraction_date IS NOT NULL)).view_count AS last_views
FROM history
WHERE extraction_date IS NULL
