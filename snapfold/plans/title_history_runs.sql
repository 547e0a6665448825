-- Unbroken runs of consecutive snapshots per title.
WITH accepted AS (
    SELECT file_name, max(captured_at) AS captured_at
    FROM video_snapshots
    WHERE hour(captured_at) = 23 AND minute(captured_at) <= 5
    GROUP BY file_name
), staging AS (
    SELECT v.title, v.publish_date, v.duration AS duration_in_seconds, v.view_count, v.like_count,
           try_strptime(split_part(list_last(string_split(v.file_name, '_')), '.', 1), '%Y-%m-%d')::DATE AS extraction_date
    FROM video_snapshots v JOIN accepted a USING (file_name, captured_at)
), dd AS (
    SELECT title, publish_date, duration_in_seconds, view_count, like_count, extraction_date
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY title, extraction_date
            ORDER BY publish_date ASC NULLS LAST, view_count DESC NULLS LAST,
                     like_count DESC NULLS LAST, duration_in_seconds DESC NULLS LAST) AS rn
        FROM staging
    ) WHERE rn = 1
), dates AS (
    SELECT extraction_date,
           row_number() OVER (ORDER BY extraction_date) AS seq,
           lead(extraction_date) OVER (ORDER BY extraction_date) AS next_date,
           count(*) OVER () AS n
    FROM (SELECT DISTINCT extraction_date FROM staging WHERE extraction_date IS NOT NULL)
)
SELECT title, min(extraction_date) AS run_start, max(extraction_date) AS run_end,
       count(*)::INTEGER AS snapshots, max(seq) < max(n) AS ends_with_tombstone
FROM (
    SELECT dd.title, dd.extraction_date, seq, n,
           seq - row_number() OVER (PARTITION BY dd.title ORDER BY seq) AS island
    FROM dd JOIN dates USING (extraction_date)
    WHERE dd.title IS NOT NULL
)
GROUP BY title, island
