-- The rows of the latest run of the cumulative history.
WITH staging AS (SELECT * FROM @snapshot_csv_to_staging), dates AS (
    SELECT extraction_date,
           row_number() OVER (ORDER BY extraction_date) AS seq,
           lead(extraction_date) OVER (ORDER BY extraction_date) AS next_date,
           count(*) OVER () AS n
    FROM (SELECT DISTINCT extraction_date FROM staging WHERE extraction_date IS NOT NULL)
), history AS (SELECT * FROM @cumulative_backfill)
SELECT * FROM history WHERE run_date = (SELECT max(extraction_date) FROM dates)
