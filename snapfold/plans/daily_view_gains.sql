-- View and like changes since the immediately preceding snapshot date.
WITH staging AS (SELECT * FROM @snapshot_csv_to_staging), dd AS (SELECT * FROM @dedup_snapshot_titles), dates AS (
    SELECT extraction_date,
           row_number() OVER (ORDER BY extraction_date) AS seq,
           lead(extraction_date) OVER (ORDER BY extraction_date) AS next_date,
           count(*) OVER () AS n
    FROM (SELECT DISTINCT extraction_date FROM staging WHERE extraction_date IS NOT NULL)
)
SELECT cur.title, cur.extraction_date,
       cur.view_count - prev.view_count AS view_gain,
       cur.like_count - prev.like_count AS like_gain
FROM (SELECT dd.*, seq FROM dd JOIN dates USING (extraction_date) WHERE title IS NOT NULL) cur
JOIN (SELECT dd.*, seq FROM dd JOIN dates USING (extraction_date) WHERE title IS NOT NULL) prev
  ON prev.title = cur.title AND prev.seq = cur.seq - 1
