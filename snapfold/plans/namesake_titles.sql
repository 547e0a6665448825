-- Titles carried by more than one staging row of a date.
WITH staging AS (SELECT * FROM @snapshot_csv_to_staging)
SELECT title, extraction_date, count(*) AS rows,
       count(DISTINCT publish_date) AS distinct_publish,
       count(*) - count(DISTINCT (title, publish_date, duration_in_seconds, view_count, like_count, extraction_date)) AS exact_repeats
FROM staging
GROUP BY title, extraction_date
HAVING count(*) > 1
