-- Live episodes and combined latest views per guest.
WITH staging AS (SELECT * FROM @snapshot_csv_to_staging), dates AS (
    SELECT extraction_date,
           row_number() OVER (ORDER BY extraction_date) AS seq,
           lead(extraction_date) OVER (ORDER BY extraction_date) AS next_date,
           count(*) OVER () AS n
    FROM (SELECT DISTINCT extraction_date FROM staging WHERE extraction_date IS NOT NULL)
), history AS (SELECT * FROM @cumulative_backfill)
SELECT guest_name, count(*) AS episodes, sum(list_last(video_stats).view_count) AS total_views,
       min(publish_date) AS first_published
FROM history
WHERE extraction_date IS NOT NULL AND run_date = (SELECT max(extraction_date) FROM dates)
  AND guest_name IS NOT NULL AND guest_name NOT IN ('', '-')
GROUP BY guest_name
