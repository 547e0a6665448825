-- Archived lines of the first file by name (none when it has no archive copy).
SELECT line_no, datetime, value FROM tick_lines
WHERE store = 'archive' AND file_name = (SELECT min(file_name) FROM tick_lines)
