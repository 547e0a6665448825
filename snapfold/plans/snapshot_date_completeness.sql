-- Calendar days in the snapshot span without an accepted capture holding rows.
WITH files AS (
    SELECT try_strptime(split_part(list_last(string_split(file_name, '_')), '.', 1), '%Y-%m-%d')::DATE AS d,
           bool_or(hour(captured_at) = 23 AND minute(captured_at) <= 5) AS loaded
    FROM video_snapshots
    GROUP BY 1
    HAVING d IS NOT NULL
), span AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM files
)
SELECT span.d AS missing_date,
       CASE WHEN files.d IS NULL THEN 'no_file' ELSE 'outside_window' END AS reason
FROM span LEFT JOIN files USING (d)
WHERE NOT coalesce(files.loaded, false)
