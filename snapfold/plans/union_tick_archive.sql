-- Archived and local lines of the first file by name, duplicates kept.
SELECT datetime, value FROM tick_lines
WHERE store IN ('archive', 'local') AND file_name = (SELECT min(file_name) FROM tick_lines)
