-- Staging rows of the latest snapshot date.
WITH staging AS (SELECT * FROM @snapshot_csv_to_staging)
SELECT * FROM staging WHERE extraction_date = (SELECT max(extraction_date) FROM staging)
