-- The latest run's rows with that day's publish text.
WITH staging AS (SELECT * FROM @snapshot_csv_to_staging), dd AS (SELECT * FROM @dedup_snapshot_titles), dates AS (
    SELECT extraction_date,
           row_number() OVER (ORDER BY extraction_date) AS seq,
           lead(extraction_date) OVER (ORDER BY extraction_date) AS next_date,
           count(*) OVER () AS n
    FROM (SELECT DISTINCT extraction_date FROM staging WHERE extraction_date IS NOT NULL)
), history AS (SELECT * FROM @cumulative_backfill)
SELECT h.run_date, h.title, t.publish_date AS today_publish_text, h.publish_date, h.extraction_date,
       len(h.video_stats)::INTEGER AS stats_days
FROM history h
LEFT JOIN (SELECT title, publish_date FROM dd
           WHERE extraction_date = (SELECT max(extraction_date) FROM dates)) t
  ON t.title IS NOT DISTINCT FROM h.title AND h.extraction_date IS NOT NULL
WHERE h.run_date = (SELECT max(extraction_date) FROM dates)
