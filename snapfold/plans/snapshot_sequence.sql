-- Snapshot dates numbered in order, linked to their predecessor, with staging rows per date.
WITH staging AS (SELECT * FROM @snapshot_csv_to_staging)
SELECT extraction_date,
       row_number() OVER (ORDER BY extraction_date)::INTEGER AS seq,
       lag(extraction_date) OVER (ORDER BY extraction_date) AS previous_date,
       date_diff('day', lag(extraction_date) OVER (ORDER BY extraction_date), extraction_date)::INTEGER AS gap_days,
       rows
FROM (SELECT extraction_date, count(*) AS rows FROM staging WHERE extraction_date IS NOT NULL GROUP BY 1)
