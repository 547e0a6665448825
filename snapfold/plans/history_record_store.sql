-- Each record of the cumulative history once: its history's start, the run that added it and the tombstone's run.
WITH runs AS (
    SELECT extraction_date AS run_date, row_number() OVER (ORDER BY extraction_date) AS seq
    FROM (SELECT DISTINCT extraction_date FROM @snapshot_csv_to_staging WHERE extraction_date IS NOT NULL)
), lists AS (
    SELECT h.title, h.run_date, h.extraction_date, h.video_stats,
        first_run.run_date AS started
    FROM @cumulative_backfill h
    JOIN runs own USING (run_date)
    JOIN runs first_run ON first_run.seq = own.seq - len(h.video_stats) + 1
), added AS (
    SELECT title, started, run_date AS from_run, video_stats[len(video_stats)] AS record FROM lists
)
SELECT a.title, a.started, a.from_run, t.run_date AS to_run,
    a.record.extraction_date AS stat_date, a.record.view_count AS view_count, a.record.like_count AS like_count
FROM added a
LEFT JOIN lists t ON t.extraction_date IS NULL AND t.title IS NOT DISTINCT FROM a.title AND t.started = a.started
