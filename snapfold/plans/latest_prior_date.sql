-- Greatest earlier snapshot date, or the day before when there is none.
WITH staging AS (SELECT * FROM @snapshot_csv_to_staging)
SELECT extraction_date,
       coalesce(lag(extraction_date) OVER (ORDER BY extraction_date),
                (extraction_date - INTERVAL 1 DAY)::DATE) AS prior_date
FROM (SELECT DISTINCT extraction_date FROM staging WHERE extraction_date IS NOT NULL)
