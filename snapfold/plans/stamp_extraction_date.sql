-- Date written in each file name.
SELECT file_name,
       CASE WHEN regexp_full_match(split_part(list_last(string_split(file_name, '_')), '.', 1), '\d{4}-\d{2}-\d{2}')
            THEN try_strptime(split_part(list_last(string_split(file_name, '_')), '.', 1), '%Y-%m-%d')::DATE
       END AS extraction_date
FROM (SELECT DISTINCT file_name FROM video_snapshots)
