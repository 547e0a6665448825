-- Vanished titles beside new ones of the same run, publish text and duration.
WITH dd AS (
    SELECT * FROM @dedup_snapshot_titles WHERE extraction_date IS NOT NULL
), dates AS (
    SELECT extraction_date, row_number() OVER (ORDER BY extraction_date) AS seq FROM (SELECT DISTINCT extraction_date FROM dd)
), rows AS (
    SELECT dd.*, seq, seq - row_number() OVER (PARTITION BY title ORDER BY seq) AS island
    FROM dd JOIN dates USING (extraction_date) WHERE title IS NOT NULL
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY title, island ORDER BY seq)::INTEGER AS days,
           lead(seq) OVER (PARTITION BY title ORDER BY seq) AS next_seq,
           min(seq) OVER (PARTITION BY title) AS first_seq
    FROM rows
)
SELECT new.extraction_date AS run_date, old.title AS old_title, new.title AS new_title, new.publish_date,
       new.duration_in_seconds, old.days AS history_days, old.view_count AS old_views, new.view_count AS new_views
FROM placed old JOIN placed new
  ON new.seq = old.seq + 1 AND new.publish_date = old.publish_date AND new.duration_in_seconds = old.duration_in_seconds
WHERE new.seq = new.first_seq AND old.next_seq IS DISTINCT FROM old.seq + 1
