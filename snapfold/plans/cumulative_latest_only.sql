-- Live rows of the last run with the length and latest record of their history.
WITH staging AS (SELECT * FROM @snapshot_csv_to_staging), dates AS (
    SELECT extraction_date,
           row_number() OVER (ORDER BY extraction_date) AS seq,
           lead(extraction_date) OVER (ORDER BY extraction_date) AS next_date,
           count(*) OVER () AS n
    FROM (SELECT DISTINCT extraction_date FROM staging WHERE extraction_date IS NOT NULL)
), history AS (SELECT * FROM @cumulative_backfill)
SELECT title, guest_name, publish_date, duration_in_seconds, main_episode, mma_episode, toon_episode,
       extraction_date, len(video_stats)::INTEGER AS stats_days,
       list_last(video_stats).view_count AS view_count,
       list_last(video_stats).like_count AS like_count
FROM history
WHERE extraction_date IS NOT NULL AND run_date = (SELECT max(extraction_date) FROM dates)
