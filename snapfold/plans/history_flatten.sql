-- One row per stored history record.
WITH history AS (SELECT * FROM @cumulative_backfill)
SELECT run_date, title, extraction_date AS row_date, pos::INTEGER AS pos,
       video_stats[pos].extraction_date AS stat_date,
       video_stats[pos].view_count AS view_count,
       video_stats[pos].like_count AS like_count
FROM (SELECT *, unnest(generate_series(1, len(video_stats))) AS pos FROM history)
