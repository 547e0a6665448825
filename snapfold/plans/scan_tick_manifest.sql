-- Local lines of every listed file; names without local lines add nothing.
SELECT file_name, line_no, datetime, value FROM tick_lines
WHERE store = 'local' AND file_name IN (SELECT DISTINCT file_name FROM tick_lines)
