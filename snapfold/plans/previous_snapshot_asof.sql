-- Per run after the first, the previous run's live rows it merges with.
WITH staging AS (SELECT * FROM @snapshot_csv_to_staging), dates AS (
    SELECT extraction_date,
           row_number() OVER (ORDER BY extraction_date) AS seq,
           lead(extraction_date) OVER (ORDER BY extraction_date) AS next_date,
           count(*) OVER () AS n
    FROM (SELECT DISTINCT extraction_date FROM staging WHERE extraction_date IS NOT NULL)
), history AS (SELECT * FROM @cumulative_backfill)
SELECT d.next_date AS run_date, h.run_date AS prior_date, h.title, h.guest_name, h.publish_date,
       h.duration_in_seconds, len(h.video_stats)::INTEGER AS stats_days,
       list_last(h.video_stats).view_count AS last_views
FROM history h JOIN dates d ON d.extraction_date = h.run_date
WHERE h.extraction_date IS NOT NULL AND d.next_date IS NOT NULL
